-- Country, province, city and ISP of every valid client address; '-' when no or several ranges match.
{classified_log}
SELECT c.topic, c."partition", c."offset", c.ip_num,
       CASE WHEN l.n_match = 1 THEN l.country ELSE '-' END AS country,
       CASE WHEN l.n_match = 1 THEN l.province ELSE '-' END AS province,
       CASE WHEN l.n_match = 1 THEN l.city ELSE '-' END AS city,
       CASE WHEN l.n_match = 1 THEN l.isp ELSE '-' END AS isp
FROM classified c JOIN located l USING (rid)
