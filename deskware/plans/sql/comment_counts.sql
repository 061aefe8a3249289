-- needs: trade_rows
SELECT lower(regexp_replace(comments, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS comment_key,
       count(*) AS calls, count(DISTINCT broker_id) AS brokers
FROM trade_rows WHERE comments IS NOT NULL GROUP BY 1
