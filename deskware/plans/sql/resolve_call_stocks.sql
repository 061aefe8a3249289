-- needs: trade_rows
SELECT call_id, stock_id FROM trade_rows
