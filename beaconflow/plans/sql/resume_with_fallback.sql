-- Start positions of cg_box_rt: fresh cache rows, else enabled durable rows.
WITH fast AS (
  SELECT DISTINCT group_name, topic_name, partition_num, "offset", 'fast' AS source FROM offset_cache
  WHERE group_name = 'cg_box_rt' AND updated_at >= TIMESTAMP '2026-11-08 00:00:00'
), durable AS (
  SELECT group_name, topic_name, partition_num,
         max(CASE WHEN enabled = 1 THEN "offset" END) AS "offset", 'durable' AS source
  FROM offset_ledger WHERE group_name = 'cg_box_rt'
  GROUP BY group_name, topic_name, partition_num
  HAVING max(CASE WHEN enabled = 0 THEN 1 ELSE 0 END) = 0
)
SELECT * FROM fast
UNION ALL
SELECT * FROM durable WHERE NOT EXISTS (SELECT 1 FROM fast) AND "offset" IS NOT NULL
