-- The device table: first and last arrival, latest version, record count and apps per device.
{classified_log}
SELECT uuid, min(arrival_ts) AS first_seen, max(arrival_ts) AS last_seen,
       arg_max(coalesce(CASE WHEN coalesce(json_type(body, '$.ver'), 'NULL') <> 'NULL' THEN json_extract_string(body, '$.ver') WHEN coalesce(json_type(v, '$.ver'), 'NULL') <> 'NULL' THEN json_extract_string(v, '$.ver') END, '-'), (arrival_ts, topic, "partition", "offset")) AS last_ver,
       count(*) AS n_records, list_sort(list_distinct(list(appkey))) AS apps
FROM accepted WHERE uuid NOT IN ('-', '') GROUP BY uuid
