-- needs: fee_terms
SELECT CAST(month(date) AS INTEGER) AS month, currency, CAST(sum(fee_term) AS DECIMAL(38,8)) AS revenue,
       count(call_status) AS trades
FROM fee_terms GROUP BY ALL
