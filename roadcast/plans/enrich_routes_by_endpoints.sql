-- Routes with weather at the destination place per forecast day and traffic between the two places,
-- each from the newest status-200 JSON-object payload of its key (ties to the larger payload_id).
WITH pl AS (SELECT place_name, printf('%.7f,%.7f', lat, lon) AS k FROM places),
rt AS (
  SELECT r.plan_id, r.route_id, r.source, r.destination, d.k AS wkey, s.k || ':' || d.k AS tkey
  FROM route_paths r JOIN pl s ON s.place_name = r.source JOIN pl d ON d.place_name = r.destination),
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
SELECT rt.plan_id, rt.route_id, rt.source, rt.destination,
       tm.traffic_distance_m, tm.traffic_duration_min, tm.no_traffic_duration_min,
       wd.e->>'$.datetime' AS date, (wd.e->>'$.temp')::DOUBLE AS temp, (wd.e->>'$.tempmin')::DOUBLE AS tempmin,
       (wd.e->>'$.tempmax')::DOUBLE AS tempmax, (wd.e->>'$.humidity')::DOUBLE AS humidity,
       (wd.e->>'$.windspeed')::DOUBLE AS windspeed, (wd.e->>'$.precip')::DOUBLE AS precip,
       wd.e->>'$.conditions' AS conditions
FROM rt JOIN wd ON wd.request_key = rt.wkey LEFT JOIN tm ON tm.request_key = rt.tkey
