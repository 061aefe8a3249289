-- needs: dim_investor
WITH RECURSIVE keys AS (
  SELECT inv_id, 'e:' || lower(regexp_replace(email, '\s', '', 'g')) AS k
  FROM dim_investor WHERE email IS NOT NULL AND length(regexp_replace(email, '\s', '', 'g')) > 0
  UNION
  SELECT inv_id, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g')
  FROM dim_investor WHERE phone IS NOT NULL AND length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7
),
anchors AS (SELECT k, min(inv_id) AS a FROM keys GROUP BY k),
edges AS (
  SELECT keys.inv_id AS x, anchors.a AS y FROM keys JOIN anchors USING (k) WHERE keys.inv_id <> anchors.a
  UNION
  SELECT anchors.a, keys.inv_id FROM keys JOIN anchors USING (k) WHERE keys.inv_id <> anchors.a
),
reach(inv_id, label) AS (
  SELECT inv_id, inv_id FROM dim_investor
  UNION
  SELECT e.y, r.label FROM reach r JOIN edges e ON e.x = r.inv_id
),
comp AS (SELECT inv_id, min(label) AS cluster_id FROM reach GROUP BY inv_id)
SELECT inv_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size FROM comp
