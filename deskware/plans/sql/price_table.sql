WITH rows AS (
  SELECT num AS stock_id,
         CASE WHEN regexp_matches(time, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
              THEN CAST(try_strptime(time, '%d/%m/%Y') AS DATE) END AS date,
         value
  FROM stock_spots
)
SELECT 4999 + row_number() OVER (ORDER BY date NULLS FIRST, stock_id NULLS FIRST, value NULLS FIRST) AS stockspot_id,
       stock_id, date, value
FROM rows
