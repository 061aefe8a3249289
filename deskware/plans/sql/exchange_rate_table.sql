WITH rows AS (
  SELECT CASE WHEN regexp_matches(date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
              THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS date,
         s_to_d, e_to_d
  FROM exchange_rates
)
SELECT 8999 + row_number() OVER (ORDER BY date NULLS FIRST, s_to_d NULLS FIRST, e_to_d NULLS FIRST) AS exrate_id,
       date, s_to_d, e_to_d
FROM rows
