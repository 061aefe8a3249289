-- needs: states_table
WITH known AS (
  SELECT state_name, min(phone_code) AS phone_code FROM states_table GROUP BY state_name HAVING count(*) = 1
),
j AS (
  SELECT s.signup_id, s.batch_id, s.phone, s.state, k.phone_code,
         TRY_CAST(regexp_extract(split_part(s.phone, '-', 1), '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS prefix,
         TRY_CAST(regexp_extract(k.phone_code, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS code
  FROM investor_signups s LEFT JOIN known k ON k.state_name = lower(rtrim(s.state))
),
r AS (
  SELECT signup_id, batch_id, phone,
         CASE WHEN state IS NULL OR phone_code IS NULL THEN 'unknown_state'
              WHEN phone IS NULL THEN NULL
              WHEN strpos(phone, '-') = 0 OR prefix IS NULL OR code IS NULL OR prefix <> code THEN 'phone_code'
         END AS reason
  FROM j
)
SELECT * FROM r WHERE reason IS NOT NULL
