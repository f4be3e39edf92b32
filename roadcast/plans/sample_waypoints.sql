-- At most eight waypoints per parsed route (ends plus six evenly spaced inner points), consecutive
-- repeats dropped, and the 7-decimal position keys built from them.
WITH r AS (
  SELECT plan_id, try_cast(node_sequence AS BIGINT[]) AS seq FROM route_paths
  WHERE regexp_full_match(node_sequence, '\s*\[\s*(-?[0-9]+(\s*,\s*-?[0-9]+)*)?\s*\]\s*')),
e AS (SELECT plan_id, unnest(range(1, len(seq) + 1)) AS i, seq FROM r WHERE seq IS NOT NULL),
j AS (SELECT e.plan_id, e.i, n.lat, n.lon FROM e LEFT JOIN road_nodes n ON n.node_id = e.seq[e.i]),
g AS (SELECT plan_id, list(struct_pack(lat := lat, lon := lon) ORDER BY i) FILTER (WHERE lat IS NOT NULL) AS pts
      FROM j GROUP BY plan_id),
p AS (SELECT r.plan_id, coalesce(g.pts, []) AS pts FROM r LEFT JOIN g USING (plan_id) WHERE r.seq IS NOT NULL),
s AS (SELECT plan_id, pts, len(pts) AS n,
             least(greatest((len(pts) - 2) / 7.0, 1.0), greatest(len(pts) - 2, 0)::DOUBLE) AS step FROM p),
w AS (
  SELECT plan_id, n,
         CASE WHEN n <= 8 THEN pts
              ELSE list_concat([pts[1]],
                               list_transform(range(1, 7), lambda k: pts[round_even(k * step, 0)::INT + 1]),
                               [pts[n]]) END AS sampled
  FROM s),
d AS (SELECT plan_id, n, list_filter(sampled, lambda x, i: i = 1 OR x <> sampled[i - 1]) AS wp FROM w)
SELECT plan_id, n::INT AS n_points, wp AS waypoints,
       CASE WHEN len(wp) >= 2 THEN array_to_string(list_transform(wp, lambda q: printf('%.7f,%.7f', q.lat, q.lon)), ':') END AS positions_key,
       CASE WHEN len(wp) >= 2 THEN printf('%.7f,%.7f', wp[len(wp)].lat, wp[len(wp)].lon) END AS weather_key
FROM d
