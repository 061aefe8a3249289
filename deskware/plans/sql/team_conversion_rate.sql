-- needs: trade_rows, broker_team_bridge
SELECT b.team_id, CAST(year(t.date) AS INTEGER) AS year, CAST(month(t.date) AS INTEGER) AS month,
       count(*) AS calls, count(t.call_status) AS trades, CAST(count(t.call_status) AS DOUBLE) / count(*) AS rate
FROM trade_rows t LEFT JOIN broker_team_bridge b ON b.broker_id = t.broker_id
WHERE t.date IS NOT NULL
GROUP BY ALL
