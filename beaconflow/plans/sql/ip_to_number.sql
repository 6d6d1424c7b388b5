-- Client address of matched lines folded into a 64-bit number by shifts and OR.
WITH m AS (
  SELECT topic, "partition", "offset",
         string_split(regexp_extract(line, '(?s)^(\d+\.\d+\.\d+\.\d+).*?logger.php\?(.*?) HTTP.*$', 1), '.') AS o
  FROM log_lines
  WHERE coalesce(regexp_full_match(line, '(?s)(\d+\.\d+\.\d+\.\d+).*?logger.php\?(.*?) HTTP.*'), false)
), n AS (
  SELECT topic, "partition", "offset", TRY_CAST(o[1] AS BIGINT) AS a, TRY_CAST(o[2] AS BIGINT) AS b,
         TRY_CAST(o[3] AS BIGINT) AS c, TRY_CAST(o[4] AS BIGINT) AS d FROM m
)
SELECT topic, "partition", "offset",
       CASE WHEN a IS NULL OR b IS NULL OR c IS NULL OR d IS NULL THEN NULL
            ELSE (a << 24) | (b << 16) | (c << 8) | d END AS ip_num,
       (a IS NULL OR b IS NULL OR c IS NULL OR d IS NULL) AS bad_ip
FROM n
