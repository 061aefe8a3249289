-- needs: approved_providers, price_table, exchange_rate_table, states_table, dim_investor, dim_broker, dim_sales_team, broker_team_bridge, dim_stock, dim_call, fact_call
SELECT 'approved_providers' AS table_name, count(*) AS row_count FROM approved_providers
UNION ALL SELECT 'stock_spots', count(*) FROM price_table
UNION ALL SELECT 'exchange_rates', count(*) FROM exchange_rate_table
UNION ALL SELECT 'states', count(*) FROM states_table
UNION ALL SELECT 'dim_investor', count(*) FROM dim_investor
UNION ALL SELECT 'dim_broker', count(*) FROM dim_broker
UNION ALL SELECT 'dim_sales_team', count(*) FROM dim_sales_team
UNION ALL SELECT 'fact_broker_team', count(*) FROM broker_team_bridge
UNION ALL SELECT 'dim_stock', count(*) FROM dim_stock
UNION ALL SELECT 'dim_call', count(*) FROM dim_call
UNION ALL SELECT 'fact_call', count(*) FROM fact_call
