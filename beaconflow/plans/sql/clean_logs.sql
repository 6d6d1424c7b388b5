-- Each accepted line of 'box_rt' as its app's configured field names and values in turn order.
{cleaned_log}, resolved AS (
  SELECT rid, topic, "partition", "offset", appkey, names, i,
         coalesce(CASE f WHEN 'country' THEN country WHEN 'province' THEN province WHEN 'city' THEN city
                         WHEN 'isp' THEN isp WHEN 'appkey' THEN appkey WHEN 'ltype' THEN ltype_out
                         WHEN 'value' THEN value_text WHEN 'dt' THEN tp[1]
                         WHEN 'hour' THEN coalesce(string_split(regexp_replace(tp[2], ':+$', ''), ':')[1], '-')
                         WHEN 'mins' THEN coalesce(string_split(regexp_replace(tp[2], ':+$', ''), ':')[2], '-')
                         ELSE CASE WHEN coalesce(json_type(body, '$."' || f || '"'), 'NULL') <> 'NULL'
                                   THEN CASE WHEN json_type(body, '$."' || f || '"') = 'VARCHAR'
                                             THEN json_extract_string(body, '$."' || f || '"')
                                             ELSE CAST(json_extract(body, '$."' || f || '"') AS VARCHAR) END
                                   WHEN coalesce(json_type(v, '$."' || f || '"'), 'NULL') <> 'NULL'
                                   THEN CASE WHEN json_type(v, '$."' || f || '"') = 'VARCHAR'
                                             THEN json_extract_string(v, '$."' || f || '"')
                                             ELSE CAST(json_extract(v, '$."' || f || '"') AS VARCHAR) END END
                    END, '-') AS val
  FROM fields
)
SELECT topic, "partition", "offset", appkey, names, list(val ORDER BY i) AS "values"
FROM resolved GROUP BY rid, topic, "partition", "offset", appkey, names
