-- needs: trade_rows
SELECT call_id, inv_id, stock_id, date, call_status, cost,
       CAST(round(CAST(cost AS DOUBLE) / CAST(price AS DOUBLE), 6) AS DECIMAL(24,6)) AS shares
FROM trade_rows
WHERE inv_id IS NOT NULL AND date IS NOT NULL AND call_status IS NOT NULL AND cost IS NOT NULL AND price <> 0
