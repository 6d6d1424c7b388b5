-- JSON keys sent per app at top level and inside value, and whether the spec of 'box_rt' selects them.
{classified_log}
, recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") appkey, body, v FROM classified
  WHERE body IS NOT NULL AND NOT missing_ltype AND NOT bad_json AND has_appkey AND appkey <> '-'
), keys AS (
  SELECT appkey, 'top' AS level, unnest(list_distinct(json_keys(body))) AS key FROM recs
  UNION ALL
  SELECT appkey, 'value' AS level, unnest(list_distinct(json_keys(v))) AS key FROM recs WHERE v IS NOT NULL
)
SELECT k.appkey, k.level, k.key, count(*) AS n_records,
       EXISTS (SELECT 1 FROM spec_fields f WHERE f.appkey = k.appkey AND f.field = k.key) AS configured
FROM keys k GROUP BY ALL
