-- Every rejected raw line of 'box_rt' with its reason.
{classified_log}
SELECT topic, "partition", "offset", arrival_ts, line, reason FROM classified WHERE reason IS NOT NULL
