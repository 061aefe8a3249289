WITH calls AS (
  SELECT c.src_seq, c.broker, c.stock, c.value, c.iid,
         4000 + row_number() OVER (ORDER BY c.src_seq) AS call_id,
         CASE WHEN regexp_matches(c.date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
              THEN CAST(try_strptime(c.date, '%d/%m/%Y') AS DATE) END AS day,
         regexp_replace(c.broker, '^\s+|\s+$', '', 'g') AS broker_t,
         regexp_replace(c.stock, '^\s+|\s+$', '', 'g') AS stock_t,
         regexp_replace(c.value, '^-', '') AS body
  FROM call_log c
),
typed AS (
  SELECT *,
         CASE WHEN regexp_matches(broker_t, '^[+-]?[0-9]+$') THEN TRY_CAST(broker_t AS BIGINT) END AS broker_int,
         CASE WHEN regexp_matches(stock_t, '^[+-]?[0-9]+$') THEN TRY_CAST(stock_t AS BIGINT) END AS stock_int,
         ends_with(value, '$') AS dollars
  FROM calls
),
broker_names AS (
  SELECT lower(rtrim(name)) AS k, CASE WHEN count(DISTINCT num) = 1 THEN min(num) END AS num
  FROM brokers WHERE name IS NOT NULL GROUP BY 1
),
stock_names AS (
  SELECT lower(rtrim(name)) AS k, count(DISTINCT num) AS matches,
         CASE WHEN count(DISTINCT num) = 1 THEN min(num) END AS num
  FROM stocks WHERE name IS NOT NULL GROUP BY 1
),
spots AS (
  SELECT num AS stock_id,
         CASE WHEN regexp_matches(time, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
              THEN CAST(try_strptime(time, '%d/%m/%Y') AS DATE) END AS day,
         value
  FROM stock_spots
),
prices AS (
  SELECT stock_id, day, min(value) AS price
  FROM spots WHERE stock_id IS NOT NULL AND day IS NOT NULL
  GROUP BY 1, 2 HAVING count(DISTINCT value) = 1
),
resolved AS (
  SELECT t.*,
         COALESCE(t.broker_int, bn.num) AS broker_id,
         CASE WHEN lower(rtrim(t.stock)) = '0' THEN NULL
              WHEN t.stock_int IS NOT NULL THEN t.stock_int
              ELSE sn.num END AS stock_id,
         CASE WHEN t.stock_int IS NULL AND COALESCE(sn.matches, 0) = 0 THEN t.stock END AS comments,
         CASE WHEN lower(rtrim(t.stock)) = '0' THEN NULL
              WHEN starts_with(t.value, '-') THEN 'sold'
              WHEN t.value IS NOT NULL THEN 'purchased' END AS call_status
  FROM typed t
  LEFT JOIN broker_names bn ON bn.k = CASE WHEN t.broker_int IS NULL THEN lower(rtrim(t.broker)) END
  LEFT JOIN stock_names sn ON sn.k = CASE WHEN t.stock_int IS NULL THEN lower(rtrim(t.stock)) END
),
priced AS (
  SELECT r.*, rtrim(s.type) AS stock_type, p.price,
         regexp_replace(substr(r.body, 1, length(r.body) - 1), '^\s+|\s+$', '', 'g') AS amount_t,
         r.body AS count_t
  FROM resolved r
  LEFT JOIN stocks s ON s.num = r.stock_id
  LEFT JOIN prices p ON p.stock_id = r.stock_id AND p.day = r.day
)
SELECT call_id, src_seq, day AS date, broker_id, iid AS inv_id, stock_id, call_status,
       CASE WHEN dollars THEN
              CASE WHEN regexp_matches(amount_t, '^[0-9]+(\.[0-9]+)?$')
                   THEN TRY_CAST(round(TRY_CAST(amount_t AS DECIMAL(38,18)), 4) AS DECIMAL(18,4)) END
            ELSE
              CASE WHEN regexp_matches(count_t, '^[0-9]+(\.[0-9]+)?$')
                   THEN TRY_CAST(round(TRY_CAST(count_t AS DECIMAL(20,6)) * price, 4) AS DECIMAL(18,4)) END
       END AS cost,
       comments, stock_type, price, value
FROM priced
