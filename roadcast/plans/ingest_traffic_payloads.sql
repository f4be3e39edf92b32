-- One summary row per traffic payload: routes[0].summary of a status-200 JSON object body.
WITH b AS (
  SELECT payload_id, request_key, fetched_at, status,
         CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS j
  FROM traffic_payloads),
p AS (
  SELECT payload_id, request_key, fetched_at, status,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract(j, '$.routes[0].summary') END AS s
  FROM b),
q AS (SELECT *, coalesce(json_type(s) = 'OBJECT', false) AS has_summary FROM p)
SELECT payload_id, request_key, fetched_at, status, has_summary,
       CASE WHEN has_summary THEN (s->>'$.lengthInMeters')::DOUBLE END AS traffic_distance_m,
       CASE WHEN has_summary THEN coalesce((s->>'$.travelTimeInSeconds')::DOUBLE, 0) / 60 END AS traffic_duration_min,
       CASE WHEN has_summary THEN (s->>'$.noTrafficTravelTimeInSeconds')::DOUBLE / 60 END AS no_traffic_duration_min
FROM q
