-- needs: check_email_providers, check_phone_codes
WITH bad AS (SELECT batch_id FROM check_email_providers UNION SELECT batch_id FROM check_phone_codes)
SELECT batch_id, count(*) AS rows, batch_id NOT IN (SELECT batch_id FROM bad) AS accepted
FROM investor_signups GROUP BY batch_id
