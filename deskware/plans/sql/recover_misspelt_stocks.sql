-- needs: trade_rows, daily_prices
WITH c AS (
  SELECT lower(rtrim(comments)) AS stock_text, date, value, cost FROM trade_rows WHERE comments IS NOT NULL AND call_status IS NOT NULL
),
near AS (
  SELECT t.stock_text, s.num, levenshtein(t.stock_text, lower(rtrim(s.name))) AS distance
  FROM (SELECT DISTINCT stock_text FROM c) t CROSS JOIN stocks s WHERE s.name IS NOT NULL
),
lowest AS (SELECT stock_text, min(distance) AS distance FROM near GROUP BY 1 HAVING min(distance) <= 2),
meant AS (
  SELECT l.stock_text, l.distance, CASE WHEN count(DISTINCT n.num) = 1 THEN min(n.num) END AS stock_id
  FROM lowest l JOIN near n ON n.stock_text = l.stock_text AND n.distance = l.distance GROUP BY ALL
),
priced AS (
  SELECT m.*, c.cost, c.value, regexp_replace(c.value, '^-', '') AS body, p.price
  FROM c JOIN meant m ON m.stock_text = c.stock_text LEFT JOIN daily_prices p ON p.stock_id = m.stock_id AND p.date = c.date
)
SELECT stock_text, CAST(distance AS INTEGER) AS distance, stock_id, count(*) AS calls, CAST(sum(cost) AS DECIMAL(38,4)) AS cost_before,
       CAST(sum(CASE WHEN ends_with(value, '$') THEN cost
                     WHEN regexp_matches(body, '^[0-9]+(\.[0-9]+)?$') THEN CAST(round(TRY_CAST(body AS DECIMAL(20,6)) * price, 4) AS DECIMAL(18,4)) END)
            AS DECIMAL(38,4)) AS cost_after
FROM priced GROUP BY ALL
