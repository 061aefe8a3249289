WITH shared AS (
  SELECT lower(rtrim(name)) AS name_key, count(DISTINCT num) AS brokers
  FROM brokers WHERE name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT num) > 1
),
named_calls AS (
  SELECT lower(rtrim(broker)) AS k, count(*) AS calls FROM call_log
  WHERE TRY_CAST(regexp_extract(broker, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL
  GROUP BY 1
)
SELECT s.name_key, s.brokers, COALESCE(c.calls, 0) AS calls
FROM shared s LEFT JOIN named_calls c ON c.k = s.name_key
