-- needs: trade_rows
SELECT call_id, cost FROM trade_rows
