-- needs: key_calls
SELECT min(k.call_id) AS first_call_id, count(*) AS copies
FROM call_log c JOIN key_calls k ON k.src_seq = c.src_seq
GROUP BY c.broker, c.date, c.stock, c.value, c.iid, c.month
HAVING count(*) > 1
