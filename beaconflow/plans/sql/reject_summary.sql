-- Rejected lines of 'box_rt' per reason, topic and arrival hour.
{classified_log}
SELECT reason, topic, date_trunc('hour', arrival_ts) AS hour, count(*) AS n,
       count(DISTINCT ("partition", "offset")) AS n_distinct
FROM classified WHERE reason IS NOT NULL GROUP BY ALL
