WITH parts AS (
  SELECT email, string_split(email, '@')[-1] AS after_at FROM past_investors WHERE email IS NOT NULL
)
SELECT DISTINCT lower(substr(after_at, 1, strpos(after_at, '.') - 1)) AS provider
FROM parts WHERE strpos(email, '@') > 0 AND strpos(after_at, '.') > 1
