-- Sessions per device on strict device time, split at gaps over 1,800 s.
{classified_log}
, t AS (
  SELECT uuid, appkey, try_strptime(itime_text, '%Y-%m-%d %H:%M:%S') AS ts FROM accepted
  WHERE uuid NOT IN ('-', '') AND regexp_full_match(itime_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
), g AS (
  SELECT *, CASE WHEN epoch(ts) - epoch(lag(ts) OVER (PARTITION BY uuid ORDER BY ts)) <= 1800 THEN 0 ELSE 1 END AS brk
  FROM t WHERE ts IS NOT NULL
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY uuid ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g
)
SELECT uuid, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_records,
       list_sort(list_distinct(list(appkey))) AS apps
FROM s GROUP BY uuid, sid
