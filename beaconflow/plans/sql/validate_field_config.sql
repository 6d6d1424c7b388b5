-- Every (job key, appkey) whose enabled field configuration cannot be used, with its first problem.
WITH rows AS (
  SELECT DISTINCT streaming_key, appkey, field, turn FROM field_config WHERE enabled = 1
), g AS (
  SELECT streaming_key, appkey, count(*) AS n, count(turn) AS n_turn, count(DISTINCT turn) AS n_dturn,
         count(DISTINCT field) AS n_dfield,
         bool_or(NOT regexp_full_match(field, '[A-Za-z_][A-Za-z0-9_]*')) AS bad
  FROM rows GROUP BY ALL
)
SELECT streaming_key, appkey,
       CASE WHEN n_turn < n THEN 'null_turn' WHEN n_dturn < n THEN 'duplicate_turn'
            WHEN n_dfield < n THEN 'duplicate_field' WHEN bad THEN 'bad_name' END AS problem
FROM g
WHERE n_turn < n OR n_dturn < n OR n_dfield < n OR bad
