-- The stored route of least travel time in traffic for each origin and destination.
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
d AS (SELECT plan_id, n, list_filter(sampled, lambda x, i: i = 1 OR x <> sampled[i - 1]) AS wp FROM w),
a AS (SELECT p.source, p.destination, k.key, min(p.plan_id) AS plan_id
      FROM route_paths p JOIN (SELECT plan_id, CASE WHEN len(wp) >= 2 THEN array_to_string(list_transform(wp, lambda q: printf('%.7f,%.7f', q.lat, q.lon)), ':') END AS key FROM d) k USING (plan_id)
      WHERE k.key IS NOT NULL GROUP BY ALL),
tv AS (SELECT request_key, payload_id, fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS j
       FROM traffic_payloads WHERE status = 200),
tl AS (SELECT request_key, json_extract(arg_max(j, (fetched_at, payload_id)), '$.routes[0].summary') AS s
       FROM tv WHERE json_type(j) = 'OBJECT' GROUP BY request_key),
m AS (SELECT a.source, a.destination, a.plan_id, (s->>'$.travelTimeInSeconds')::DOUBLE / 60 AS minutes,
             (s->>'$.lengthInMeters')::DOUBLE AS metres
      FROM a JOIN tl ON tl.request_key = a.key),
o AS (SELECT *, row_number() OVER w AS place, lead(minutes) OVER w AS second,
             count(*) OVER (PARTITION BY source, destination) AS n_timed
      FROM m WHERE minutes > 0 WINDOW w AS (PARTITION BY source, destination ORDER BY minutes, plan_id))
SELECT o.source, o.destination, o.plan_id, p.route_id, o.minutes AS traffic_duration_min,
       o.metres AS traffic_distance_m, o.n_timed, o.second - o.minutes AS lead_min
FROM o JOIN route_paths p USING (plan_id) WHERE o.place = 1
