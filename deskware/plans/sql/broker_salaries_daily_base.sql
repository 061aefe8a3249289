-- needs: trade_rows
WITH per_day AS (
  SELECT broker_id, date,
         sum(CASE WHEN stock_id IS NOT NULL AND call_status IS NOT NULL AND cost IS NOT NULL
                  THEN cost * CASE WHEN lower(rtrim(stock_type)) = 'blue chip stock' THEN 0.01 ELSE 0.5 END END) AS commission
  FROM trade_rows GROUP BY ALL
)
SELECT broker_id, CAST(month(date) AS INTEGER) AS month,
       CAST(sum(CASE WHEN date IS NULL THEN 0 ELSE 100 END + COALESCE(commission, 0)) AS DECIMAL(38,6)) AS salary
FROM per_day GROUP BY ALL
