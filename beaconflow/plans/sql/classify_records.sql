-- First failed check of every log line under the spec of job key 'box_rt' (null when accepted).
{classified_log}
SELECT topic, "partition", "offset",
       CASE WHEN matched AND NOT bad_param THEN CASE WHEN has_appkey THEN appkey END END AS appkey,
       reason
FROM classified
