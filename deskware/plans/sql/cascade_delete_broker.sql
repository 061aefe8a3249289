-- needs: broker_team_bridge, fact_call
WITH target AS (SELECT max(num) AS b FROM brokers),
refused AS (SELECT count(*) > 0 AS r FROM fact_call WHERE broker_id = (SELECT b FROM target))
SELECT team_id, broker_id FROM broker_team_bridge
WHERE (SELECT r FROM refused) OR broker_id IS DISTINCT FROM (SELECT b FROM target)
