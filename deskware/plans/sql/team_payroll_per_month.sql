-- needs: broker_salaries, broker_team_bridge
SELECT b.team_id, s.month, CAST(sum(s.salary) AS DECIMAL(38,6)) AS payroll, count(DISTINCT s.broker_id) AS brokers
FROM broker_salaries s LEFT JOIN broker_team_bridge b ON b.broker_id = s.broker_id
GROUP BY ALL
