-- needs: trade_rows
SELECT call_id, call_status FROM trade_rows
