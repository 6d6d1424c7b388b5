-- Distinct well-formed ranges (null labels as '-') flagged for overlaps, plus a malformed-count row.
WITH good AS (
  SELECT DISTINCT coalesce(country, '-') AS country, coalesce(province, '-') AS province,
         coalesce(city, '-') AS city, coalesce(isp, '-') AS isp, ip_start, ip_end
  FROM ip_ranges
  WHERE ip_start IS NOT NULL AND ip_end IS NOT NULL AND ip_start >= 0 AND ip_end <= 4294967295
    AND ip_start <= ip_end
)
SELECT g.*, EXISTS (
         SELECT 1 FROM good o
         WHERE o.ip_start <= g.ip_end AND g.ip_start <= o.ip_end
           AND (o.country, o.province, o.city, o.isp, o.ip_start, o.ip_end)
               IS DISTINCT FROM (g.country, g.province, g.city, g.isp, g.ip_start, g.ip_end)) AS overlaps,
       CAST(NULL AS BIGINT) AS n_malformed
FROM good g
UNION ALL
SELECT '#malformed', NULL, NULL, NULL, NULL, NULL, NULL, count(*)
FROM ip_ranges
WHERE ip_start IS NULL OR ip_end IS NULL OR ip_start < 0 OR ip_end > 4294967295 OR ip_start > ip_end
