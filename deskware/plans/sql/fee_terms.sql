-- needs: trade_rows, dim_investor, states_table, daily_rates
WITH cur AS (
  SELECT i.inv_id, lower(rtrim(s.cur)) AS currency
  FROM dim_investor i LEFT JOIN states_table s ON s.state_id = i.state_id
),
j AS (
  SELECT t.*, c.currency, r.s_to_d, r.e_to_d
  FROM trade_rows t
  LEFT JOIN cur c ON c.inv_id = t.inv_id
  LEFT JOIN daily_rates r ON r.date = t.date
)
SELECT *,
       cost * CASE WHEN lower(rtrim(stock_type)) = 'blue chip stock' THEN 0.0025
                   WHEN stock_type IS NOT NULL THEN 0.005 ELSE 0 END
       + CASE WHEN currency = 'shekel' THEN
                CASE WHEN call_status = 'purchased' THEN ceil(s_to_d * 0.02) ELSE floor(s_to_d * 0.02) END
              WHEN currency = 'euro' THEN
                CASE WHEN call_status = 'purchased' THEN ceil(e_to_d * 0.01) ELSE floor(e_to_d * 0.01) END
              ELSE 0 END AS fee_term
FROM j
