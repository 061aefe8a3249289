-- needs: sales_terms, broker_team_bridge
SELECT b.team_id, s.*
FROM sales_terms s LEFT JOIN broker_team_bridge b ON b.broker_id = s.broker_id
