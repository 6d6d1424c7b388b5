-- Unordered pairs of distinct well-formed ranges sharing addresses, with the shared span.
WITH good AS (
  SELECT DISTINCT coalesce(country, '-') AS country, coalesce(province, '-') AS province,
         coalesce(city, '-') AS city, coalesce(isp, '-') AS isp, ip_start, ip_end
  FROM ip_ranges
  WHERE ip_start IS NOT NULL AND ip_end IS NOT NULL AND ip_start >= 0 AND ip_end <= 4294967295
    AND ip_start <= ip_end
)
SELECT a.ip_start AS a_ip_start, a.ip_end AS a_ip_end, a.city AS a_city,
       b.ip_start AS b_ip_start, b.ip_end AS b_ip_end, b.city AS b_city,
       greatest(a.ip_start, b.ip_start) AS overlap_start, least(a.ip_end, b.ip_end) AS overlap_end
FROM good a JOIN good b
  ON a.ip_start <= b.ip_end AND b.ip_start <= a.ip_end
 AND (a.ip_start, a.ip_end, a.country, a.province, a.city, a.isp)
     < (b.ip_start, b.ip_end, b.country, b.province, b.city, b.isp)
