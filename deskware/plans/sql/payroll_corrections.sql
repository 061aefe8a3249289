-- needs: trade_rows
WITH calls AS (
  SELECT t.*, c.received_at >= date_trunc('month', t.date) + INTERVAL 1 MONTH AS late
  FROM trade_rows t JOIN call_log c ON c.src_seq = t.src_seq
  WHERE t.date IS NOT NULL
),
payroll AS (
  SELECT *, CASE WHEN stock_id IS NULL OR call_status IS NULL OR cost IS NULL THEN 0
                 WHEN lower(rtrim(stock_type)) = 'blue chip stock' THEN cost * 0.01 ELSE cost * 0.5 END AS commission
  FROM calls
),
due AS (
  SELECT broker_id, stock_id, date, call_status, cost, stock_type, 100 + sum(commission) AS pay, count_if(late) AS late_calls
  FROM payroll GROUP BY ALL
),
paid AS (
  SELECT broker_id, stock_id, date, call_status, cost, stock_type, 100 + sum(commission) AS pay
  FROM payroll WHERE NOT late GROUP BY ALL
),
due_months AS (
  SELECT broker_id, year(date) AS year, month(date) AS month, sum(pay) AS due, sum(late_calls) AS late_calls
  FROM due GROUP BY ALL
),
paid_months AS (
  SELECT broker_id, year(date) AS year, month(date) AS month, sum(pay) AS paid FROM paid GROUP BY ALL
)
SELECT d.broker_id, CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
       CAST(coalesce(p.paid, 0) AS DECIMAL(38,6)) AS paid, CAST(d.due AS DECIMAL(38,6)) AS due,
       CAST(d.due - coalesce(p.paid, 0) AS DECIMAL(38,6)) AS correction, CAST(d.late_calls AS BIGINT) AS late_calls
FROM due_months d LEFT JOIN paid_months p
  ON p.broker_id IS NOT DISTINCT FROM d.broker_id AND p.year = d.year AND p.month = d.month
