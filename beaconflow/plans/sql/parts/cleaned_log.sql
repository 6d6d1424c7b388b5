-- Accepted lines with the configured fields of their apps.
{classified_log}
, spec_lists AS (
  SELECT appkey, list(field ORDER BY turn) AS names
  FROM (SELECT DISTINCT c.appkey, c.field, c.turn FROM field_config c JOIN spec s USING (appkey)
        WHERE c.streaming_key = 'box_rt' AND c.enabled = 1)
  GROUP BY appkey
), rows AS (
  SELECT c.rid, c.topic, c."partition", c."offset", c.appkey, c.body, c.v, c.ltype_out,
         string_split(rtrim(c.itime_text, ' '), ' ') AS tp, s.names,
         CASE WHEN l.n_match = 1 THEN l.country ELSE '-' END AS country,
         CASE WHEN l.n_match = 1 THEN l.province ELSE '-' END AS province,
         CASE WHEN l.n_match = 1 THEN l.city ELSE '-' END AS city,
         CASE WHEN l.n_match = 1 THEN l.isp ELSE '-' END AS isp,
         CASE json_type(c.body, '$.value') WHEN 'VARCHAR' THEN json_extract_string(c.body, '$.value')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(c.body, '$.value') AS VARCHAR) END AS value_text
  FROM classified c JOIN spec_lists s USING (appkey) JOIN located l USING (rid)
  WHERE c.reason IS NULL
), fields AS (
  SELECT rid, topic, "partition", "offset", appkey, names, unnest(names) AS f, generate_subscripts(names, 1) AS i,
         body, v, ltype_out, tp, country, province, city, isp, value_text
  FROM rows
)
