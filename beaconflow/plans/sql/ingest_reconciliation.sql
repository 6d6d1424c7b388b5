-- Per partition: input, accepted and rejected counts, repeats and offset gaps under 'box_rt'.
{classified_log}
SELECT topic, "partition", count(*) AS n_input, count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected, count(DISTINCT "offset") AS n_distinct,
       count(*) - count(DISTINCT "offset") AS n_repeated, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_gaps
FROM classified GROUP BY ALL
