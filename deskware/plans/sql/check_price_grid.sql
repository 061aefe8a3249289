-- needs: price_table, trade_rows
WITH per_day AS (
  SELECT stock_id, date, count(*) AS rows,
         count(CASE WHEN value = 0 THEN 1 END) AS zero, count(CASE WHEN value IS NULL THEN 1 END) AS nul
  FROM price_table GROUP BY ALL
)
SELECT stock_id, date, 'repeated' AS problem, rows FROM per_day WHERE rows > 1
UNION ALL SELECT stock_id, date, 'zero', rows FROM per_day WHERE zero > 0
UNION ALL SELECT stock_id, date, 'null', rows FROM per_day WHERE nul > 0
UNION ALL
SELECT DISTINCT t.stock_id, t.date, 'missing', 0 FROM trade_rows t
WHERE t.value IS NOT NULL AND NOT ends_with(t.value, '$') AND t.stock_id IS NOT NULL AND t.date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM price_table p WHERE p.stock_id = t.stock_id AND p.date = t.date)
