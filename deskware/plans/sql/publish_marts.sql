-- needs: new_investors_mart, broker_sales_per_month, broker_ranking, team_sales_per_day, team_sales_per_month, team_ranking, broker_salaries, monthly_revenues, monthly_gross_profits
SELECT 'new_investors_mart' AS mart_name, count(*) AS row_count FROM new_investors_mart
UNION ALL SELECT 'broker_sales_per_month', count(*) FROM broker_sales_per_month
UNION ALL SELECT 'broker_ranking', count(*) FROM broker_ranking
UNION ALL SELECT 'team_sales_per_day', count(*) FROM team_sales_per_day
UNION ALL SELECT 'team_sales_per_month', count(*) FROM team_sales_per_month
UNION ALL SELECT 'team_ranking', count(*) FROM team_ranking
UNION ALL SELECT 'broker_salaries', count(*) FROM broker_salaries
UNION ALL SELECT 'monthly_revenues', count(*) FROM monthly_revenues
UNION ALL SELECT 'monthly_gross_profits', count(*) FROM monthly_gross_profits
