-- Current offset per group and partition: the rows of its largest commit_seq.
WITH latest AS (
  SELECT group_name, topic_name, partition_num, max(commit_seq) AS commit_seq
  FROM offset_commits GROUP BY group_name, topic_name, partition_num
)
SELECT c.group_name, c.topic_name, c.partition_num, max(c.until_offset) AS "offset",
       l.commit_seq, max(c.committed_at) AS committed_at
FROM offset_commits c
JOIN latest l USING (group_name, topic_name, partition_num)
WHERE c.commit_seq = l.commit_seq
GROUP BY c.group_name, c.topic_name, c.partition_num, l.commit_seq
