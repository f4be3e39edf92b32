-- Weather at each route's last sampled waypoint per forecast day and traffic over its sampled
-- waypoints, each from the newest status-200 JSON-object payload of its key.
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
k AS (
  SELECT plan_id, len(wp)::INT AS positions_sampled,
         printf('%.7f,%.7f', wp[len(wp)].lat, wp[len(wp)].lon) AS wkey,
         array_to_string(list_transform(wp, lambda q: printf('%.7f,%.7f', q.lat, q.lon)), ':') AS tkey
  FROM d WHERE len(wp) >= 2),
rt AS (SELECT r.plan_id, r.route_id, r.source, r.destination, k.positions_sampled, k.wkey, k.tkey
       FROM route_paths r JOIN k USING (plan_id)),
wv AS (SELECT request_key, payload_id, fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS j
       FROM weather_payloads WHERE status = 200),
wl AS (SELECT request_key, arg_max(j, (fetched_at, payload_id)) AS j FROM wv WHERE json_type(j) = 'OBJECT'
       GROUP BY request_key),
wd AS (SELECT request_key, unnest(json_extract(j, '$.days[*]')) AS e FROM wl
       WHERE json_type(json_extract(j, '$.days')) = 'ARRAY'),
tv AS (SELECT request_key, payload_id, fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS j
       FROM traffic_payloads WHERE status = 200),
tl AS (SELECT request_key, arg_max(j, (fetched_at, payload_id)) AS j FROM tv WHERE json_type(j) = 'OBJECT'
       GROUP BY request_key),
ts AS (SELECT request_key, json_extract(j, '$.routes[0].summary') AS s FROM tl),
tm AS (SELECT request_key,
              CASE WHEN json_type(s) = 'OBJECT' THEN (s->>'$.lengthInMeters')::DOUBLE END AS traffic_distance_m,
              CASE WHEN json_type(s) = 'OBJECT' THEN coalesce((s->>'$.travelTimeInSeconds')::DOUBLE, 0) / 60 END AS traffic_duration_min,
              CASE WHEN json_type(s) = 'OBJECT' THEN (s->>'$.noTrafficTravelTimeInSeconds')::DOUBLE / 60 END AS no_traffic_duration_min
       FROM ts)
SELECT rt.plan_id, rt.route_id, rt.source, rt.destination, rt.positions_sampled,
       tm.traffic_distance_m, tm.traffic_duration_min, tm.no_traffic_duration_min,
       wd.e->>'$.datetime' AS date, (wd.e->>'$.temp')::DOUBLE AS temp, (wd.e->>'$.tempmin')::DOUBLE AS tempmin,
       (wd.e->>'$.tempmax')::DOUBLE AS tempmax, (wd.e->>'$.humidity')::DOUBLE AS humidity,
       (wd.e->>'$.windspeed')::DOUBLE AS windspeed, (wd.e->>'$.precip')::DOUBLE AS precip,
       wd.e->>'$.conditions' AS conditions
FROM rt JOIN wd ON wd.request_key = rt.wkey LEFT JOIN tm ON tm.request_key = rt.tkey
