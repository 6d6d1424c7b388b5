-- Plays, devices and valid watch time per content id of the 'playback' app under 'box_rt'.
{classified_log}, plays AS (
  SELECT uuid,
         coalesce(CASE WHEN coalesce(json_type(body, '$.contentid'), 'NULL') <> 'NULL' THEN json_extract_string(body, '$.contentid')
                       WHEN coalesce(json_type(v, '$.contentid'), 'NULL') <> 'NULL' THEN json_extract_string(v, '$.contentid') END, '-') AS contentid,
         coalesce(CASE WHEN coalesce(json_type(body, '$.playtime'), 'NULL') <> 'NULL' THEN json_extract_string(body, '$.playtime')
                       WHEN coalesce(json_type(v, '$.playtime'), 'NULL') <> 'NULL' THEN json_extract_string(v, '$.playtime') END, '-') AS playtime
  FROM accepted
  WHERE appkey = 'playback'
)
SELECT contentid, count(*) AS n_plays,
       count(DISTINCT CASE WHEN uuid NOT IN ('-', '') THEN uuid END) AS n_devices,
       coalesce(sum(CASE WHEN regexp_full_match(playtime, '[0-9]{1,9}') THEN CAST(playtime AS BIGINT) END), 0) AS total_playtime,
       count(*) FILTER (WHERE NOT regexp_full_match(playtime, '[0-9]{1,9}')) AS n_bad_playtime
FROM plays
GROUP BY contentid
