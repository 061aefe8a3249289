-- needs: trade_rows, dim_broker, dim_stock, dim_investor
WITH t AS (
  SELECT *,
         COALESCE(value IS NOT NULL AND NOT ends_with(value, '$')
                  AND TRY_CAST(regexp_extract(value, '^-?([0-9]+(?:\.[0-9]+)?)$', 1) AS DECIMAL(18,6)) IS NOT NULL,
                  false) AS share_text
  FROM trade_rows
),
r AS (
  SELECT call_id, src_seq,
         CASE WHEN date IS NULL THEN 'no_date'
              WHEN broker_id IS NULL OR broker_id NOT IN (SELECT broker_id FROM dim_broker) THEN 'unknown_broker'
              WHEN stock_id IS NOT NULL AND stock_id NOT IN (SELECT stock_id FROM dim_stock) THEN 'unknown_stock'
              WHEN value IS NOT NULL AND cost IS NULL AND NOT (share_text AND price IS NULL) THEN 'bad_amount'
              WHEN share_text AND price IS NULL AND stock_id IS NOT NULL THEN 'no_price'
              WHEN inv_id IS NULL OR inv_id NOT IN (SELECT inv_id FROM dim_investor WHERE inv_id IS NOT NULL) THEN 'unknown_investor'
         END AS reason
  FROM t
)
SELECT * FROM r WHERE reason IS NOT NULL
