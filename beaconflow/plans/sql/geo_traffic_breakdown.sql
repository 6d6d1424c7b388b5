-- Accepted records and devices per app, device date, country and ISP.
{classified_log}
SELECT a.appkey, a.tp[1] AS dt,
       CASE WHEN l.n_match = 1 THEN l.country ELSE '-' END AS country,
       CASE WHEN l.n_match = 1 THEN l.isp ELSE '-' END AS isp,
       count(*) AS n_records, count(DISTINCT CASE WHEN a.uuid NOT IN ('-', '') THEN a.uuid END) AS n_devices
FROM accepted a JOIN located l USING (rid)
GROUP BY ALL
