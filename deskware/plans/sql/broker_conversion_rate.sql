-- needs: trade_rows
SELECT broker_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS calls, count(call_status) AS trades, CAST(count(call_status) AS DOUBLE) / count(*) AS rate
FROM trade_rows WHERE date IS NOT NULL GROUP BY ALL
