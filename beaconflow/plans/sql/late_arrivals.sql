-- Accepted records whose strict device time lags arrival by more than an hour.
{classified_log}
SELECT topic, "partition", "offset", appkey, its AS itime_ts, arrival_ts,
       CAST(floor(epoch(arrival_ts)) - epoch(its) AS BIGINT) AS lateness_s
FROM (SELECT *, CASE WHEN regexp_full_match(itime_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(itime_text, '%Y-%m-%d %H:%M:%S') END AS its FROM accepted)
WHERE its IS NOT NULL AND floor(epoch(arrival_ts)) - epoch(its) > 3600
