-- needs: dim_investor, investor_identity_clusters, fact_call
WITH m AS (SELECT c.cluster_id, i.* FROM dim_investor i JOIN investor_identity_clusters c ON c.inv_id = i.inv_id),
calls AS (SELECT c.cluster_id, count(*) AS calls FROM fact_call f JOIN investor_identity_clusters c ON c.inv_id = f.inv_id GROUP BY 1)
SELECT m.cluster_id AS inv_id,
       max(first_name) FILTER (WHERE m.inv_id = m.cluster_id) AS first_name, max(last_name) FILTER (WHERE m.inv_id = m.cluster_id) AS last_name,
       arg_min(email, m.inv_id) FILTER (WHERE email IS NOT NULL) AS email, arg_min(state_id, m.inv_id) FILTER (WHERE state_id IS NOT NULL) AS state_id,
       arg_min(phone, m.inv_id) FILTER (WHERE phone IS NOT NULL) AS phone,
       arg_min(annual_salary, m.inv_id) FILTER (WHERE annual_salary IS NOT NULL) AS annual_salary,
       max(curr_status) FILTER (WHERE m.inv_id = m.cluster_id) AS curr_status, count(*) AS records, COALESCE(any_value(c.calls), 0) AS calls
FROM m LEFT JOIN calls c ON c.cluster_id = m.cluster_id GROUP BY m.cluster_id
