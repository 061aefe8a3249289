-- needs: states_table
WITH ids AS (
  SELECT state_name, CASE WHEN count(*) = 1 THEN min(state_id) END AS state_id FROM states_table GROUP BY 1
),
base AS (SELECT COALESCE(max(num), 2000) AS m FROM past_investors)
SELECT (SELECT m FROM base) + row_number() OVER (ORDER BY n.src_seq) AS inv_id,
       CASE WHEN strpos(n.investor_name, ' ') > 0 THEN substr(n.investor_name, 1, strpos(n.investor_name, ' ') - 1) ELSE n.investor_name END AS first_name,
       CASE WHEN strpos(n.investor_name, ' ') > 0 THEN substr(n.investor_name, strpos(n.investor_name, ' ') + 1) END AS last_name,
       n.email, i.state_id, n.phone, n.income AS annual_salary, 'new' AS curr_status
FROM new_investors n
LEFT JOIN ids i ON i.state_name = CASE WHEN lower(rtrim(n.state)) = 'israeli' THEN 'israel' ELSE lower(rtrim(n.state)) END
