-- needs: trade_rows
SELECT call_id, comments FROM trade_rows
