-- needs: exchange_rate_table, trade_rows
WITH per_day AS (
  SELECT date, count(*) AS rows, count(CASE WHEN s_to_d IS NULL OR e_to_d IS NULL THEN 1 END) AS incomplete
  FROM exchange_rate_table GROUP BY date
)
SELECT date, 'repeated' AS problem, rows FROM per_day WHERE rows > 1
UNION ALL SELECT date, 'null_rate', rows FROM per_day WHERE incomplete > 0
UNION ALL
SELECT DISTINCT date, 'missing', 0 FROM trade_rows
WHERE date IS NOT NULL AND date NOT IN (SELECT date FROM exchange_rate_table WHERE date IS NOT NULL)
