-- Durable ledger after copying fresh cache offsets of cg_box_rt onto matching rows.
WITH fast AS (
  SELECT DISTINCT group_name, topic_name, partition_num, "offset" FROM offset_cache
  WHERE group_name = 'cg_box_rt' AND updated_at >= TIMESTAMP '2026-11-08 00:00:00'
)
SELECT d.group_name, d.topic_name, d.partition_num, coalesce(f."offset", d."offset") AS "offset", d.enabled
FROM offset_ledger d LEFT JOIN fast f USING (group_name, topic_name, partition_num)
