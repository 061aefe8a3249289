-- needs: fee_terms
SELECT broker_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS calls, count(call_status) AS trades,
       CAST(sum(cost) AS DECIMAL(38,4)) AS revenue, CAST(sum(fee_term) AS DECIMAL(38,8)) AS fee_income,
       count(DISTINCT inv_id) AS investors
FROM fee_terms WHERE date IS NOT NULL GROUP BY ALL
