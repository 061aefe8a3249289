-- needs: states_table, new_investor_rows
SELECT r.inv_id,
       CASE WHEN s.state_id IS NULL THEN r.phone
            ELSE s.phone_code || '-' || COALESCE(
                   CASE WHEN s.state_name = 'israel' THEN substr(r.phone, 2, 2) || substr(r.phone, 5) ELSE r.phone END, '')
       END AS phone
FROM new_investor_rows r LEFT JOIN states_table s ON s.state_id = r.state_id
