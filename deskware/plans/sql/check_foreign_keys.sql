-- needs: fact_call, dim_investor, dim_broker, dim_stock, broker_team_bridge
SELECT 'call_investor' AS fk, call_id AS row_id, inv_id AS value FROM fact_call
WHERE inv_id IS NOT NULL AND inv_id NOT IN (SELECT inv_id FROM dim_investor WHERE inv_id IS NOT NULL)
UNION ALL
SELECT 'call_broker', call_id, broker_id FROM fact_call
WHERE broker_id IS NOT NULL AND broker_id NOT IN (SELECT broker_id FROM dim_broker WHERE broker_id IS NOT NULL)
UNION ALL
SELECT 'call_stock', call_id, stock_id FROM fact_call
WHERE stock_id IS NOT NULL AND stock_id NOT IN (SELECT stock_id FROM dim_stock WHERE stock_id IS NOT NULL)
UNION ALL
SELECT 'team_broker', team_id, broker_id FROM broker_team_bridge
WHERE broker_id IS NOT NULL AND broker_id NOT IN (SELECT broker_id FROM dim_broker WHERE broker_id IS NOT NULL)
UNION ALL
SELECT 'team_broker', team_id, team_id FROM broker_team_bridge
WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT broker_id FROM dim_broker WHERE broker_id IS NOT NULL)
