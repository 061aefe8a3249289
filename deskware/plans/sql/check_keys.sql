-- needs: states_table, dim_investor
SELECT 'price_day' AS "check", CAST(num AS VARCHAR) || '|' || time AS key_text, count(*) AS rows
FROM stock_spots GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'rate_day', date, count(*) FROM exchange_rates GROUP BY date HAVING count(*) > 1
UNION ALL
SELECT 'state_name', state_name, count(*) FROM states_table GROUP BY state_name HAVING count(*) > 1
UNION ALL
SELECT 'stock_id', CAST(num AS VARCHAR), count(*) FROM stocks GROUP BY num HAVING count(*) > 1
UNION ALL
SELECT 'stock_name', lower(rtrim(name)), count(*) FROM stocks WHERE name IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'inv_id', CAST(inv_id AS VARCHAR), count(*) FROM dim_investor GROUP BY inv_id HAVING count(*) > 1 OR inv_id IS NULL
