-- devlog_main and devlog_media replayed from the durable offsets of cg_box_rt.
WITH s AS (
  SELECT topic_name, partition_num, max(CASE WHEN enabled = 1 THEN "offset" END) AS start,
         max(CASE WHEN enabled = 0 THEN 1 ELSE 0 END) AS excluded
  FROM offset_ledger WHERE group_name = 'cg_box_rt' GROUP BY ALL
)
SELECT l.topic, l."partition", l."offset", l.arrival_ts, l.line
FROM log_lines l LEFT JOIN s ON s.topic_name = l.topic AND s.partition_num = l."partition"
WHERE l.topic IN ('devlog_main', 'devlog_media') AND coalesce(s.excluded, 0) = 0
  AND (s.start IS NULL OR l."offset" >= s.start)
