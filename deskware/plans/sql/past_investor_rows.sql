-- needs: states_table
WITH ids AS (
  SELECT state_name, CASE WHEN count(*) = 1 THEN min(state_id) END AS state_id FROM states_table GROUP BY 1
)
SELECT p.num AS inv_id,
       CASE WHEN strpos(p.name, ' ') > 0 THEN substr(p.name, 1, strpos(p.name, ' ') - 1) ELSE p.name END AS first_name,
       CASE WHEN strpos(p.name, ' ') > 0 THEN substr(p.name, strpos(p.name, ' ') + 1) END AS last_name,
       p.email, i.state_id, p.phone, p.annual_salary, 'past' AS curr_status
FROM past_investors p LEFT JOIN ids i ON i.state_name = lower(rtrim(p.state))
