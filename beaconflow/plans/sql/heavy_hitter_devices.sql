-- The 20 devices with the most accepted records, with their share.
{classified_log}
, per AS (
  SELECT uuid, count(*) AS n_records FROM accepted WHERE uuid NOT IN ('-', '') GROUP BY uuid
)
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, uuid ASC) AS INTEGER) AS rank, uuid, n_records,
       n_records / (SELECT sum(n_records) FROM per) AS share
FROM per ORDER BY n_records DESC, uuid ASC LIMIT 20
