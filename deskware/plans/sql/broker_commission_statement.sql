-- needs: trade_rows
WITH groups AS (
  SELECT broker_id, stock_id, date, call_status, cost, stock_type, sum(cost) AS total
  FROM trade_rows GROUP BY ALL
),
parts AS (
  SELECT broker_id, CAST(month(date) AS INTEGER) AS month,
         CASE WHEN date IS NULL THEN 0 ELSE 100 END AS base,
         CASE WHEN stock_id IS NOT NULL AND call_status IS NOT NULL AND cost IS NOT NULL
                   AND lower(rtrim(stock_type)) = 'blue chip stock' THEN total * 0.01 ELSE 0 END AS blue,
         CASE WHEN stock_id IS NOT NULL AND call_status IS NOT NULL AND cost IS NOT NULL
                   AND lower(rtrim(stock_type)) IS DISTINCT FROM 'blue chip stock' THEN total * 0.5 ELSE 0 END AS other
  FROM groups
)
SELECT broker_id, month,
       CAST(sum(base) AS DECIMAL(38,6)) AS base_pay,
       CAST(sum(blue) AS DECIMAL(38,6)) AS blue_chip_commission,
       CAST(sum(other) AS DECIMAL(38,6)) AS other_commission,
       CAST(sum(base) + sum(blue) + sum(other) AS DECIMAL(38,6)) AS salary
FROM parts GROUP BY ALL
