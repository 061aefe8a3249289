SELECT 4000 + row_number() OVER (ORDER BY src_seq) AS call_id, src_seq FROM call_log
