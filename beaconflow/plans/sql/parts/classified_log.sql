-- The log as every query reads it: requests, parameters, decoded payloads, reasons for rejection (classified),
-- one row per accepted position (accepted) and the place of each address (located).
WITH spec AS (
  SELECT appkey
  FROM (SELECT DISTINCT streaming_key, appkey, field, turn, enabled FROM field_config
        WHERE streaming_key = 'box_rt' AND enabled = 1)
  GROUP BY appkey
  HAVING count(*) = count(turn) AND count(DISTINCT turn) = count(*) AND count(DISTINCT field) = count(*)
     AND bool_and(regexp_full_match(field, '[A-Za-z_][A-Za-z0-9_]*'))
), spec_fields AS (
  SELECT DISTINCT c.appkey, c.field FROM field_config c JOIN spec s USING (appkey)
  WHERE c.streaming_key = 'box_rt' AND c.enabled = 1
), good_ranges AS (
  SELECT DISTINCT coalesce(country, '-') AS country, coalesce(province, '-') AS province,
         coalesce(city, '-') AS city, coalesce(isp, '-') AS isp, ip_start, ip_end
  FROM ip_ranges
  WHERE ip_start IS NOT NULL AND ip_end IS NOT NULL AND ip_start >= 0 AND ip_end <= 4294967295
    AND ip_start <= ip_end
), req AS (
  SELECT row_number() OVER () AS rid, topic, "partition", "offset", arrival_ts, line,
         coalesce(regexp_full_match(line, '(?s)(\d+\.\d+\.\d+\.\d+).*?logger.php\?(.*?) HTTP.*'), false) AS matched,
         regexp_extract(line, '(?s)^(\d+\.\d+\.\d+\.\d+).*?logger.php\?(.*?) HTTP.*$', 1) AS ip,
         regexp_replace(regexp_extract(line, '(?s)^(\d+\.\d+\.\d+\.\d+).*?logger.php\?(.*?) HTTP.*$', 2), '&+$', '') AS q
  FROM log_lines
), params AS (
  SELECT *, string_split(q, '&') AS p,
         matched AND NOT (q <> '' AND list_bool_and(list_transform(string_split(q, '&'),
                                                   lambda x: contains(x, '=') AND NOT ends_with(x, '=')))) AS bad_param
  FROM req
), vals AS (
  SELECT rid, topic, "partition", "offset", arrival_ts, line, ip, matched, bad_param,
         list_transform(string_split(ip, '.'), lambda o: TRY_CAST(o AS BIGINT)) AS octets,
         CASE WHEN matched AND NOT bad_param THEN list_filter(p, lambda x: split_part(x, '=', 1) = 'appkey')[-1] END AS appkey_piece,
         CASE WHEN matched AND NOT bad_param THEN list_filter(p, lambda x: split_part(x, '=', 1) = 'ltype')[-1] END AS ltype_piece,
         CASE WHEN matched AND NOT bad_param THEN list_filter(p, lambda x: split_part(x, '=', 1) = 'enc')[-1] END AS enc_piece,
         CASE WHEN matched AND NOT bad_param THEN list_filter(p, lambda x: split_part(x, '=', 1) = 'log')[-1] END AS log_piece
  FROM params
), named AS (
  SELECT rid, topic, "partition", "offset", arrival_ts, line, ip, matched, bad_param,
         matched AND list_bool_or(list_transform(octets, lambda o: o IS NULL)) AS bad_ip,
         CASE WHEN matched AND NOT list_bool_or(list_transform(octets, lambda o: o IS NULL))
              THEN (octets[1] << 24) | (octets[2] << 16) | (octets[3] << 8) | octets[4] END AS ip_num,
         split_part(appkey_piece, '=', 2) AS appkey, split_part(ltype_piece, '=', 2) AS ltype,
         split_part(enc_piece, '=', 2) AS enc, split_part(log_piece, '=', 2) AS log,
         appkey_piece IS NOT NULL AS has_appkey, ltype_piece IS NOT NULL AS has_ltype,
         enc_piece IS NOT NULL AS has_enc, log_piece IS NOT NULL AS has_log
  FROM vals
), decoded AS (
  SELECT *, NOT has_enc OR enc = '0' AS plain,
         regexp_matches(log, '%($|.$|[^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f])')
           OR (has_enc AND enc <> '0' AND has_ltype
               AND regexp_matches(ltype, '%($|.$|[^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f])')) AS bad_encoding
  FROM named
), payload AS (
  SELECT *,
         CASE WHEN has_log AND NOT bad_encoding THEN
           CASE WHEN plain THEN url_decode(replace(log, '+', ' '))
                ELSE translate(url_decode(replace(log, '+', ' ')),
                               '"_/0123456789:;<=>ABCDEFGHIJKLMNOPabcdefghijklmnopqrstuvwxyz',
                               '_"ABCDEFGHIJKLMNOP/0123456789:;<=>nopqrstuvwxyzabcdefghijklm') END END AS body,
         CASE WHEN plain THEN CASE WHEN has_ltype THEN ltype END
              WHEN has_log AND NOT bad_encoding AND has_ltype THEN
                translate(url_decode(replace(ltype, '+', ' ')),
                          '"_/0123456789:;<=>ABCDEFGHIJKLMNOPabcdefghijklmnopqrstuvwxyz',
                          '_"ABCDEFGHIJKLMNOP/0123456789:;<=>nopqrstuvwxyzabcdefghijklm') END AS ltype_out,
         has_log AND NOT bad_encoding AND NOT (NOT has_enc OR enc = '0') AND NOT has_ltype AS missing_ltype
  FROM decoded
), valid AS (
  SELECT *, CASE WHEN body IS NOT NULL AND NOT missing_ltype AND json_valid(body)
                 THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
  FROM payload
), parsed AS (
  SELECT *,
         body IS NOT NULL AND NOT missing_ltype
           AND NOT (is_object AND starts_with(trim(body), '{') AND ends_with(trim(body), '}')) AS bad_json,
         CASE WHEN is_object AND starts_with(trim(body), '{') AND ends_with(trim(body), '}')
              THEN json_extract(body, '$.itime') END AS itime
  FROM valid
), classified AS (
  SELECT *,
         CASE WHEN itime IS NOT NULL AND json_type(itime) <> 'NULL' THEN json_extract_string(itime, '$') END AS itime_text,
         CASE WHEN NOT matched THEN 'no_match'
              WHEN bad_param THEN 'bad_param'
              WHEN bad_ip THEN 'bad_ip'
              WHEN NOT has_log THEN 'missing_log'
              WHEN bad_encoding THEN 'bad_encoding'
              WHEN missing_ltype THEN 'missing_ltype'
              WHEN bad_json THEN 'bad_json'
              WHEN itime IS NULL OR json_type(itime) = 'NULL' THEN 'missing_itime'
              WHEN NOT has_appkey OR appkey = '-' THEN 'missing_appkey'
              WHEN appkey NOT IN (SELECT appkey FROM spec) THEN 'unknown_appkey'
         END AS reason,
         CASE WHEN NOT is_object OR bad_json THEN NULL
           WHEN json_type(body, '$.value') = 'OBJECT' THEN json_extract(body, '$.value')
           WHEN json_type(body, '$.value') = 'VARCHAR' THEN CASE WHEN json_valid(json_extract_string(body, '$.value'))
                                    THEN CASE WHEN json_type(json_extract_string(body, '$.value')) = 'OBJECT'
                                              THEN json_extract_string(body, '$.value') END END
         END AS v
  FROM parsed
), accepted AS (
  SELECT DISTINCT ON (topic, "partition", "offset") *,
         string_split(rtrim(itime_text, ' '), ' ') AS tp,
         CASE WHEN NOT is_object OR bad_json THEN NULL
              WHEN coalesce(json_type(body, '$.uuid'), 'NULL') <> 'NULL' THEN json_extract_string(body, '$.uuid')
              WHEN coalesce(json_type(v, '$.uuid'), 'NULL') <> 'NULL' THEN json_extract_string(v, '$.uuid') END AS uuid
  FROM classified WHERE reason IS NULL
), located AS (
  SELECT c.rid, count(g.ip_start) AS n_match, min(g.country) AS country, min(g.province) AS province,
         min(g.city) AS city, min(g.isp) AS isp
  FROM classified c LEFT JOIN good_ranges g ON c.ip_num BETWEEN g.ip_start AND g.ip_end
  WHERE c.matched AND NOT c.bad_ip
  GROUP BY c.rid
)
