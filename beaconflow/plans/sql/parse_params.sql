-- The appkey, ltype, enc and log parameters of every matched line.
{classified_log}
SELECT topic, "partition", "offset", bad_param,
       CASE WHEN has_appkey AND NOT bad_param THEN appkey END AS appkey,
       CASE WHEN has_ltype AND NOT bad_param THEN ltype END AS ltype,
       CASE WHEN has_enc AND NOT bad_param THEN enc END AS enc,
       CASE WHEN has_log AND NOT bad_param THEN log END AS log
FROM classified WHERE matched
