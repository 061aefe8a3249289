-- needs: exchange_rate_table
SELECT date,
       CASE WHEN count(DISTINCT s_to_d) = 1 THEN min(s_to_d) END AS s_to_d,
       CASE WHEN count(DISTINCT e_to_d) = 1 THEN min(e_to_d) END AS e_to_d
FROM exchange_rate_table WHERE date IS NOT NULL GROUP BY date
