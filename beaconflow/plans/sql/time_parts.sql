-- Device date, hour and minute text of every parsed payload with an itime.
{classified_log}
SELECT topic, "partition", "offset", tp[1] AS dt, coalesce(string_split(regexp_replace(tp[2], ':+$', ''), ':')[1], '-') AS hour, coalesce(string_split(regexp_replace(tp[2], ':+$', ''), ':')[2], '-') AS mins
FROM (SELECT *, string_split(rtrim(itime_text, ' '), ' ') AS tp FROM classified
      WHERE body IS NOT NULL AND NOT missing_ltype AND NOT bad_json AND itime_text IS NOT NULL)
