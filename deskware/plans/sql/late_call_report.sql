-- needs: trade_rows
SELECT t.broker_id, CAST(year(t.date) AS INTEGER) AS year, CAST(month(t.date) AS INTEGER) AS month,
       count(*) AS calls,
       count(CASE WHEN date_diff('day', t.date, CAST(c.received_at AS DATE)) > 0 THEN 1 END) AS late_calls,
       CAST(max(date_diff('day', t.date, CAST(c.received_at AS DATE))) AS INTEGER) AS max_delay_days
FROM trade_rows t JOIN call_log c ON c.src_seq = t.src_seq
WHERE t.date IS NOT NULL
GROUP BY ALL
