-- Per group and log partition of the topics it commits for: committed offset and lag.
WITH ext AS (
  SELECT topic AS topic_name, "partition" AS partition_num, min("offset") AS log_start,
         max("offset") + 1 AS log_end
  FROM log_lines GROUP BY topic, "partition"
), latest AS (
  SELECT group_name, topic_name, partition_num, max(commit_seq) AS s
  FROM offset_commits GROUP BY ALL
), state AS (
  SELECT c.group_name, c.topic_name, c.partition_num, max(c.until_offset) AS committed
  FROM offset_commits c JOIN latest l USING (group_name, topic_name, partition_num)
  WHERE c.commit_seq = l.s GROUP BY ALL
), gt AS (SELECT DISTINCT group_name, topic_name FROM offset_commits)
SELECT gt.group_name, e.topic_name, e.partition_num, e.log_start, e.log_end, s.committed,
       coalesce(e.log_end - s.committed, e.log_end - e.log_start) AS lag
FROM gt JOIN ext e USING (topic_name)
LEFT JOIN state s ON s.group_name = gt.group_name AND s.topic_name = e.topic_name
                 AND s.partition_num = e.partition_num
