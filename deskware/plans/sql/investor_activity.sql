-- needs: trade_rows
SELECT inv_id, count(*) AS calls,
       count(CASE WHEN call_status = 'purchased' THEN 1 END) AS purchases,
       count(CASE WHEN call_status = 'sold' THEN 1 END) AS sales,
       CAST(sum(CASE WHEN call_status = 'purchased' THEN cost END) AS DECIMAL(38,4)) AS bought,
       CAST(sum(CASE WHEN call_status = 'sold' THEN cost END) AS DECIMAL(38,4)) AS sold,
       min(date) AS first_call, max(date) AS last_call
FROM trade_rows WHERE inv_id IS NOT NULL GROUP BY inv_id
