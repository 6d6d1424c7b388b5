-- Durable ledger, fast cache and log extent side by side per group and partition.
WITH d AS (
  SELECT group_name, topic_name, partition_num, max("offset") AS durable_offset, min(enabled) AS durable_enabled
  FROM offset_ledger GROUP BY ALL
), c AS (
  SELECT group_name, topic_name, partition_num, max("offset") AS cache_offset, max(updated_at) AS cache_updated_at
  FROM offset_cache GROUP BY ALL
), e AS (
  SELECT topic AS topic_name, "partition" AS partition_num, min("offset") AS log_start, max("offset") + 1 AS log_end
  FROM log_lines GROUP BY ALL
), k AS (
  SELECT coalesce(d.group_name, c.group_name) AS group_name, coalesce(d.topic_name, c.topic_name) AS topic_name,
         coalesce(d.partition_num, c.partition_num) AS partition_num, durable_offset, durable_enabled,
         cache_offset, cache_updated_at
  FROM d FULL JOIN c USING (group_name, topic_name, partition_num)
)
SELECT k.group_name, k.topic_name, k.partition_num, durable_offset, durable_enabled, cache_offset,
       cache_updated_at, log_start, log_end,
       CASE WHEN log_end IS NULL THEN NULL
            ELSE greatest(durable_offset, cache_offset) > log_end END AS beyond_end,
       durable_offset <> cache_offset AS differs
FROM k LEFT JOIN e USING (topic_name, partition_num)
