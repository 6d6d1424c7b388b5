-- Distinct devices per app and device date among accepted records of 'box_rt'.
{classified_log}
SELECT appkey, tp[1] AS dt, count(DISTINCT CASE WHEN uuid NOT IN ('-', '') THEN uuid END) AS devices
FROM accepted
GROUP BY appkey, dt
