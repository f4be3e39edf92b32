-- Each parsed route's node ids mapped to (lat, lon) in order, unknown ids skipped and counted.
WITH r AS (
  SELECT plan_id, try_cast(node_sequence AS BIGINT[]) AS seq FROM route_paths
  WHERE regexp_full_match(node_sequence, '\s*\[\s*(-?[0-9]+(\s*,\s*-?[0-9]+)*)?\s*\]\s*')),
e AS (SELECT plan_id, unnest(range(1, len(seq) + 1)) AS i, seq FROM r WHERE seq IS NOT NULL),
j AS (SELECT e.plan_id, e.i, n.lat, n.lon FROM e LEFT JOIN road_nodes n ON n.node_id = e.seq[e.i]),
g AS (SELECT plan_id,
             list(struct_pack(lat := lat, lon := lon) ORDER BY i) FILTER (WHERE lat IS NOT NULL) AS points,
             count(*) FILTER (WHERE lat IS NULL) AS n_unknown
      FROM j GROUP BY plan_id)
SELECT r.plan_id, coalesce(g.points, []) AS points, coalesce(g.n_unknown, 0)::INT AS n_unknown
FROM r LEFT JOIN g USING (plan_id) WHERE r.seq IS NOT NULL
