-- needs: approved_providers
WITH s AS (
  SELECT signup_id, batch_id, email, string_split(email, '@')[-1] AS after_at
  FROM investor_signups WHERE email IS NOT NULL
),
p AS (
  SELECT *, CASE WHEN strpos(email, '@') > 0 AND strpos(after_at, '.') > 1
                 THEN lower(substr(after_at, 1, strpos(after_at, '.') - 1)) END AS provider
  FROM s
)
SELECT signup_id, batch_id, email, 'email_provider' AS reason
FROM p WHERE provider IS NULL OR provider NOT IN (SELECT provider FROM approved_providers)
