-- Accepted records (one per log position) and distinct devices per app, device date and hour, for 'box_rt'.
{classified_log}
SELECT appkey, tp[1] AS dt, coalesce(string_split(regexp_replace(tp[2], ':+$', ''), ':')[1], '-') AS hour,
       count(*) AS n_records, count(DISTINCT CASE WHEN uuid NOT IN ('-', '') THEN uuid END) AS n_devices
FROM accepted
GROUP BY appkey, dt, hour
