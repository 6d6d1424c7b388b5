-- The nested value member of every parsed payload, as text ('-' when absent or null).
{classified_log}
SELECT topic, "partition", "offset",
       coalesce(CASE json_type(body, '$.value') WHEN 'VARCHAR' THEN json_extract_string(body, '$.value')
                     WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$.value') AS VARCHAR) END, '-') AS value_text
FROM classified WHERE body IS NOT NULL AND NOT missing_ltype AND NOT bad_json
