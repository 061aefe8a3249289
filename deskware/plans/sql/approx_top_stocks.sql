-- needs: trade_rows
SELECT stock_id, CAST(sum(cost) AS DECIMAL(38,4)) AS turnover
FROM trade_rows WHERE stock_id IS NOT NULL GROUP BY stock_id
ORDER BY turnover DESC NULLS LAST, stock_id LIMIT 20
