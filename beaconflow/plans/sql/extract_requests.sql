-- Client IP and query of lines whose whole text matches the request pattern.
WITH m AS (
  SELECT topic, "partition", "offset",
         coalesce(regexp_full_match(line, '(?s)(\d+\.\d+\.\d+\.\d+).*?logger.php\?(.*?) HTTP.*'), false) AS matched,
         line
  FROM log_lines
)
SELECT topic, "partition", "offset", matched,
       CASE WHEN matched THEN regexp_extract(line, '(?s)^(\d+\.\d+\.\d+\.\d+).*?logger.php\?(.*?) HTTP.*$', 1) END AS ip,
       CASE WHEN matched THEN regexp_extract(line, '(?s)^(\d+\.\d+\.\d+\.\d+).*?logger.php\?(.*?) HTTP.*$', 2) END AS query
FROM m
