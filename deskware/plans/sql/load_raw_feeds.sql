SELECT 'call_log' AS feed, count(*) AS row_count,
       count(CASE WHEN date IS NOT NULL AND (NOT regexp_matches(date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                       OR try_strptime(date, '%d/%m/%Y') IS NULL) THEN 1 END) AS bad_days FROM call_log
UNION ALL SELECT 'brokers', count(*),
       count(CASE WHEN bdate IS NOT NULL AND (NOT regexp_matches(bdate, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                       OR try_strptime(bdate, '%d/%m/%Y') IS NULL) THEN 1 END) FROM brokers
UNION ALL SELECT 'stocks', count(*), 0 FROM stocks
UNION ALL SELECT 'stock_spots', count(*),
       count(CASE WHEN time IS NOT NULL AND (NOT regexp_matches(time, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                       OR try_strptime(time, '%d/%m/%Y') IS NULL) THEN 1 END) FROM stock_spots
UNION ALL SELECT 'exchange_rates', count(*),
       count(CASE WHEN date IS NOT NULL AND (NOT regexp_matches(date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                       OR try_strptime(date, '%d/%m/%Y') IS NULL) THEN 1 END) FROM exchange_rates
UNION ALL SELECT 'past_investors', count(*), 0 FROM past_investors
UNION ALL SELECT 'new_investors', count(*), 0 FROM new_investors
UNION ALL SELECT 'investor_signups', count(*), 0 FROM investor_signups
