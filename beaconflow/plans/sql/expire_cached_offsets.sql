-- Cache rows updated within one day before 2026-11-09 00:00.
SELECT group_name, topic_name, partition_num, "offset", updated_at
FROM offset_cache WHERE updated_at >= TIMESTAMP '2026-11-08 00:00:00'
