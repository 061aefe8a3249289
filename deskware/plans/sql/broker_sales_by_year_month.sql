-- needs: sales_terms
WITH g AS (
  SELECT broker_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, sum(cost) AS revenue, sum(micro_shares) AS micro
  FROM sales_terms WHERE date IS NOT NULL
  GROUP BY ALL
)
SELECT broker_id, year, month, CAST(micro // 1000000 AS BIGINT) AS num_of_shares, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS d_rank_num
FROM g
