-- Output partitions (appkey, device date, hour) written by records arriving on 2026-11-08, repeats included.
{classified_log}
SELECT appkey, tp[1] AS dt, coalesce(string_split(regexp_replace(tp[2], ':+$', ''), ':')[1], '-') AS hour, count(*) AS "rows"
FROM (SELECT *, string_split(rtrim(itime_text, ' '), ' ') AS tp FROM classified
      WHERE reason IS NULL AND arrival_ts >= TIMESTAMP '2026-11-08 00:00:00' AND arrival_ts < TIMESTAMP '2026-11-09 00:00:00')
GROUP BY ALL
