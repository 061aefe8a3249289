-- needs: trade_rows, dim_investor
WITH bought AS (
  SELECT t.inv_id, t.date, i.annual_salary, sum(t.cost) AS cost
  FROM trade_rows t JOIN dim_investor i ON i.inv_id = t.inv_id
  WHERE t.call_status = 'purchased' AND t.date IS NOT NULL AND t.cost IS NOT NULL AND i.annual_salary IS NOT NULL
  GROUP BY ALL
),
amounts AS (
  SELECT d.inv_id, d.annual_salary, d.date, sum(b.cost) AS amount
  FROM bought d JOIN bought b ON b.inv_id = d.inv_id AND b.date BETWEEN d.date - 364 AND d.date
  GROUP BY ALL
),
above AS (
  SELECT *, row_number() OVER (PARTITION BY inv_id ORDER BY amount DESC, date) AS place FROM amounts WHERE amount > annual_salary
)
SELECT inv_id, annual_salary, min(date) AS first_day, count(*) AS days_above,
       min(date) FILTER (WHERE place = 1) AS peak_day, CAST(max(amount) AS DECIMAL(38,4)) AS peak_amount
FROM above GROUP BY ALL
