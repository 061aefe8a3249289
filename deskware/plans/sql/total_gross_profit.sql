-- needs: monthly_gross_profits
SELECT CAST(sum(profit) AS DECIMAL(38,8)) AS total_profit FROM monthly_gross_profits
