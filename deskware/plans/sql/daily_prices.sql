SELECT num AS stock_id, CAST(try_strptime(time, '%d/%m/%Y') AS DATE) AS date, min(value) AS price
FROM stock_spots
WHERE num IS NOT NULL AND regexp_matches(time, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') AND try_strptime(time, '%d/%m/%Y') IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT value) = 1 AND min(value) <> 0
