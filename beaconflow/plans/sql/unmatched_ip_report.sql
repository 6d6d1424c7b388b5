-- Valid client addresses covered by no range, per /16 prefix.
{classified_log}
SELECT c.ip_num >> 16 AS prefix,
       CAST(((c.ip_num >> 24) & 255) AS VARCHAR) || '.' || CAST(((c.ip_num >> 16) & 255) AS VARCHAR) || '.0.0/16' AS prefix_text,
       count(*) AS lines, count(DISTINCT c.ip_num) AS distinct_ips
FROM classified c JOIN located l USING (rid)
WHERE l.n_match = 0
GROUP BY ALL
