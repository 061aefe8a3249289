-- needs: trade_rows, daily_prices
WITH asked AS (
  SELECT p.stock_id, p.date, arg_min(l.price, l.date) AS later
  FROM daily_prices p JOIN daily_prices l ON l.stock_id = p.stock_id AND l.date >= p.date + 30
  GROUP BY ALL
),
gains AS (
  SELECT t.broker_id, CAST(year(t.date) AS INTEGER) AS year, t.cost,
         CAST(t.cost AS DOUBLE) * (CAST(a.later AS DOUBLE) / CAST(t.price AS DOUBLE) - 1)
           * CASE WHEN t.call_status = 'sold' THEN -1 ELSE 1 END AS gain
  FROM trade_rows t JOIN asked a ON a.stock_id = t.stock_id AND a.date = t.date
  WHERE t.call_status IS NOT NULL AND t.cost IS NOT NULL
)
SELECT broker_id, year, count(*) AS trades, count(*) FILTER (WHERE gain > 0) AS winners,
       CAST(sum(cost) AS DECIMAL(38,4)) AS volume, sum(gain) AS gain,
       CASE WHEN sum(cost) <> 0 THEN sum(gain) / CAST(sum(cost) AS DOUBLE) END AS gain_rate
FROM gains GROUP BY ALL
