-- One row per days[] entry of each status-200 weather payload whose body is a JSON object with days.
WITH b AS (
  SELECT payload_id, request_key, fetched_at,
         CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS j
  FROM weather_payloads),
ok AS (
  SELECT payload_id, request_key, fetched_at, json_extract(j, '$.days') AS days
  FROM b
  WHERE json_type(j) = 'OBJECT' AND json_type(json_extract(j, '$.days')) = 'ARRAY'
    AND json_array_length(json_extract(j, '$.days')) > 0),
d AS (SELECT payload_id, request_key, fetched_at, unnest(json_extract(days, '$[*]')) AS e FROM ok)
SELECT payload_id, request_key, fetched_at, e->>'$.datetime' AS date,
       (e->>'$.temp')::DOUBLE AS temp, (e->>'$.tempmin')::DOUBLE AS tempmin, (e->>'$.tempmax')::DOUBLE AS tempmax,
       (e->>'$.humidity')::DOUBLE AS humidity, (e->>'$.windspeed')::DOUBLE AS windspeed,
       (e->>'$.precip')::DOUBLE AS precip, e->>'$.conditions' AS conditions
FROM d
