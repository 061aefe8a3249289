SELECT DISTINCT managerid AS team_id, num AS broker_id FROM brokers WHERE managerid IS NOT NULL
