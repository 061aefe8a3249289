-- needs: trade_rows
WITH t AS (
  SELECT inv_id, CAST(date_trunc('month', date) AS DATE) AS m, cost
  FROM trade_rows WHERE inv_id IS NOT NULL AND date IS NOT NULL AND call_status IS NOT NULL
),
firsts AS (SELECT inv_id, min(m) AS cohort FROM t GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS investors FROM firsts GROUP BY 1),
found AS (SELECT f.cohort, t.m, count(DISTINCT t.inv_id) AS active, sum(t.cost) AS traded FROM t JOIN firsts f ON f.inv_id = t.inv_id GROUP BY ALL),
months AS (SELECT CAST(unnest(generate_series(CAST((SELECT min(m) FROM t) AS TIMESTAMP), CAST((SELECT max(m) FROM t) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS m)
SELECT s.cohort, CAST((year(months.m) - year(s.cohort)) * 12 + month(months.m) - month(s.cohort) AS INTEGER) AS months_later, s.investors,
       COALESCE(f.active, 0) AS active, COALESCE(f.active, 0) / CAST(s.investors AS DOUBLE) AS rate,
       CAST(COALESCE(f.traded, 0) AS DECIMAL(38,4)) AS traded
FROM sizes s JOIN months ON months.m >= s.cohort LEFT JOIN found f ON f.cohort = s.cohort AND f.m = months.m
