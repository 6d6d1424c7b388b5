-- Offset span and record count per topic partition over the whole log.
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(*) AS n_records
FROM log_lines
GROUP BY topic, "partition"
