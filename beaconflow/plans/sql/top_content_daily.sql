-- Per device date, the ten playback content ids with the most distinct devices.
{classified_log}
, pb AS (
  SELECT tp[1] AS dt, coalesce(CASE WHEN coalesce(json_type(body, '$.contentid'), 'NULL') <> 'NULL' THEN json_extract_string(body, '$.contentid') WHEN coalesce(json_type(v, '$.contentid'), 'NULL') <> 'NULL' THEN json_extract_string(v, '$.contentid') END, '-') AS contentid, uuid FROM accepted WHERE appkey = 'playback'
), s AS (
  SELECT dt, contentid, count(DISTINCT CASE WHEN uuid NOT IN ('-', '') THEN uuid END) AS n_devices, count(*) AS n_plays
  FROM pb WHERE contentid NOT IN ('-', '') GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY dt ORDER BY n_devices DESC, n_plays DESC, contentid ASC) AS rank FROM s
)
SELECT dt, CAST(rank AS INTEGER) AS rank, contentid, n_devices, n_plays FROM r WHERE rank <= 10
