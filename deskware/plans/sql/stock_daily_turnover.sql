-- needs: trade_rows
SELECT stock_id, date,
       count(CASE WHEN call_status = 'purchased' THEN 1 END) AS buys,
       count(CASE WHEN call_status = 'sold' THEN 1 END) AS sells,
       CAST(sum(CASE WHEN call_status = 'purchased' THEN cost END) AS DECIMAL(38,4)) AS bought,
       CAST(sum(CASE WHEN call_status = 'sold' THEN cost END) AS DECIMAL(38,4)) AS sold
FROM trade_rows WHERE stock_id IS NOT NULL AND date IS NOT NULL AND call_status IS NOT NULL
GROUP BY stock_id, date
