-- needs: trade_rows, share_trades, daily_prices
WITH t AS (
  SELECT *, CAST(date_trunc('month', date) AS DATE) AS m, CASE WHEN call_status = 'sold' THEN -shares ELSE shares END AS signed
  FROM share_trades
),
months AS (SELECT DISTINCT m, CAST(m + INTERVAL 1 MONTH AS DATE) AS until FROM t),
firsts AS (SELECT inv_id, min(m) AS first_m FROM t GROUP BY 1),
grid AS (SELECT f.inv_id, months.m, months.until FROM firsts f JOIN months ON months.m >= f.first_m),
moves AS (SELECT inv_id, stock_id, m, sum(signed) AS change FROM t GROUP BY ALL),
positions AS (
  SELECT g.inv_id, g.m, v.stock_id, sum(v.change) AS position
  FROM grid g JOIN moves v ON v.inv_id = g.inv_id AND v.m <= g.m GROUP BY ALL
),
worth AS (
  SELECT months.m, p.stock_id, arg_max(p.price, p.date) AS price
  FROM months JOIN daily_prices p ON p.date < months.until GROUP BY ALL
),
held AS (
  SELECT p.inv_id, p.m, count(*) FILTER (WHERE p.position <> 0) AS stocks_held,
         sum(CAST(p.position AS DECIMAL(24,6)) * CAST(w.price AS DECIMAL(13,4))) AS value
  FROM positions p LEFT JOIN worth w ON w.m = p.m AND w.stock_id = p.stock_id GROUP BY ALL
),
flows AS (
  SELECT inv_id, m, sum(cost) FILTER (WHERE call_status = 'purchased') AS bought, sum(cost) FILTER (WHERE call_status = 'sold') AS sold
  FROM t GROUP BY ALL
)
SELECT h.inv_id, CAST(year(h.m) AS INTEGER) AS year, CAST(month(h.m) AS INTEGER) AS month,
       CAST(COALESCE(f.bought, 0) AS DECIMAL(38,4)) AS bought, CAST(COALESCE(f.sold, 0) AS DECIMAL(38,4)) AS sold,
       h.stocks_held, CAST(round(h.value, 4) AS DECIMAL(38,4)) AS closing_value
FROM held h LEFT JOIN flows f ON f.inv_id = h.inv_id AND f.m = h.m
