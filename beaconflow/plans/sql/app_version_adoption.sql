-- Distinct devices per app, device date and reported version, with the version's share that day.
{classified_log}
, pairs AS (
  SELECT c.appkey, string_split(rtrim(c.itime_text, ' '), ' ')[1] AS dt,
         coalesce(CASE WHEN coalesce(json_type(body, '$.ver'), 'NULL') <> 'NULL' THEN json_extract_string(body, '$.ver') WHEN coalesce(json_type(v, '$.ver'), 'NULL') <> 'NULL' THEN json_extract_string(v, '$.ver') END, '-') AS ver,
         CASE WHEN NOT is_object OR bad_json THEN NULL
              WHEN coalesce(json_type(body, '$.uuid'), 'NULL') <> 'NULL' THEN json_extract_string(body, '$.uuid')
              WHEN coalesce(json_type(v, '$.uuid'), 'NULL') <> 'NULL' THEN json_extract_string(v, '$.uuid') END AS uuid
  FROM classified c WHERE c.reason IS NULL
), valid_pairs AS (SELECT * FROM pairs WHERE uuid NOT IN ('-', '')),
per_ver AS (SELECT appkey, dt, ver, count(DISTINCT uuid) AS devices FROM valid_pairs GROUP BY ALL),
per_day AS (SELECT appkey, dt, count(DISTINCT uuid) AS day_devices FROM valid_pairs GROUP BY ALL)
SELECT appkey, dt, ver, devices, devices / day_devices AS share FROM per_ver JOIN per_day USING (appkey, dt)
