-- needs: trade_rows
SELECT call_id, broker_id, date, cost,
       CASE WHEN cost IS NOT NULL AND price IS NOT NULL AND price <> 0
            THEN CAST(floor(CAST(cost AS DOUBLE) / CAST(price AS DOUBLE) * 1000000 + 0.5) AS BIGINT) END AS micro_shares
FROM trade_rows
