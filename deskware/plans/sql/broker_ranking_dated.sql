-- needs: sales_terms
WITH g AS (
  SELECT broker_id, sum(cost) AS revenue, sum(micro_shares) AS micro
  FROM sales_terms 
  GROUP BY ALL
)
SELECT broker_id, CAST(micro // 1000000 AS BIGINT) AS num_of_shares, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(dense_rank() OVER ( ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS d_rank_num
FROM g
