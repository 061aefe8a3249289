-- needs: trade_rows
SELECT call_id, broker_id FROM trade_rows
