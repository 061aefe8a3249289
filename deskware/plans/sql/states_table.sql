WITH pairs AS (
  SELECT DISTINCT lower(rtrim(state)) AS state_name, lower(rtrim(cur)) AS cur
  FROM past_investors WHERE state IS NOT NULL
)
SELECT row_number() OVER (ORDER BY state_name, cur) AS state_id, state_name, cur,
       CASE state_name WHEN 'israel' THEN '972' WHEN 'france' THEN '33' WHEN 'spain' THEN '34'
                       WHEN 'germany' THEN '49' WHEN 'greece' THEN '30' WHEN 'usa' THEN '1'
                       WHEN 'england' THEN '44' ELSE state_name END AS phone_code
FROM pairs
