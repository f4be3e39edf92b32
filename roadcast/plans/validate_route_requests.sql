-- Requests once per request_id, typed and aligned to the 15 model fields, with an error flag.
WITH r AS (SELECT DISTINCT request_id, received_at, body FROM route_requests),
b AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j0 FROM r),
c AS (
  SELECT request_id, received_at,
         CASE WHEN body IS NULL OR trim(body) = '' THEN 'empty'
              WHEN j0 IS NULL OR json_type(j0) <> 'OBJECT' THEN 'malformed'
              WHEN len(json_keys(j0)) = 0 THEN 'empty' END AS error,
         CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j
  FROM b)
SELECT request_id, received_at,
       CASE WHEN error IS NULL THEN j->>'$.source' END AS source,
       CASE WHEN error IS NULL THEN j->>'$.destination' END AS destination,
       CASE WHEN error IS NULL THEN CASE WHEN isnan(try_cast(trim(j->>'$."traffic_distance_m"') AS DOUBLE)) THEN NULL ELSE try_cast(trim(j->>'$."traffic_distance_m"') AS DOUBLE) END END AS traffic_distance_m,
       CASE WHEN error IS NULL THEN CASE WHEN isnan(try_cast(trim(j->>'$."traffic_duration_min"') AS DOUBLE)) THEN NULL ELSE try_cast(trim(j->>'$."traffic_duration_min"') AS DOUBLE) END END AS traffic_duration_min,
       CASE WHEN error IS NULL THEN CASE WHEN isnan(try_cast(trim(j->>'$."temp"') AS DOUBLE)) THEN NULL ELSE try_cast(trim(j->>'$."temp"') AS DOUBLE) END END AS temp,
       CASE WHEN error IS NULL THEN CASE WHEN isnan(try_cast(trim(j->>'$."tempmin"') AS DOUBLE)) THEN NULL ELSE try_cast(trim(j->>'$."tempmin"') AS DOUBLE) END END AS tempmin,
       CASE WHEN error IS NULL THEN CASE WHEN isnan(try_cast(trim(j->>'$."tempmax"') AS DOUBLE)) THEN NULL ELSE try_cast(trim(j->>'$."tempmax"') AS DOUBLE) END END AS tempmax,
       CASE WHEN error IS NULL THEN CASE WHEN isnan(try_cast(trim(j->>'$."humidity"') AS DOUBLE)) THEN NULL ELSE try_cast(trim(j->>'$."humidity"') AS DOUBLE) END END AS humidity,
       CASE WHEN error IS NULL THEN CASE WHEN isnan(try_cast(trim(j->>'$."windspeed"') AS DOUBLE)) THEN NULL ELSE try_cast(trim(j->>'$."windspeed"') AS DOUBLE) END END AS windspeed,
       CASE WHEN error IS NULL THEN CASE WHEN isnan(try_cast(trim(j->>'$."conditions"') AS DOUBLE)) THEN NULL ELSE try_cast(trim(j->>'$."conditions"') AS DOUBLE) END END AS conditions,
       CASE WHEN error IS NULL THEN CASE WHEN isnan(try_cast(trim(j->>'$."is_weekend"') AS DOUBLE)) THEN NULL ELSE try_cast(trim(j->>'$."is_weekend"') AS DOUBLE) END END AS is_weekend,
       CASE WHEN error IS NULL THEN CASE WHEN isnan(try_cast(trim(j->>'$."traffic_pressure"') AS DOUBLE)) THEN NULL ELSE try_cast(trim(j->>'$."traffic_pressure"') AS DOUBLE) END END AS traffic_pressure,
       CASE WHEN error IS NULL THEN CASE WHEN isnan(try_cast(trim(j->>'$."traffic_efficiency"') AS DOUBLE)) THEN NULL ELSE try_cast(trim(j->>'$."traffic_efficiency"') AS DOUBLE) END END AS traffic_efficiency,
       CASE WHEN error IS NULL THEN CASE WHEN isnan(try_cast(trim(j->>'$."day_of_week"') AS DOUBLE)) THEN NULL ELSE try_cast(trim(j->>'$."day_of_week"') AS DOUBLE) END END AS day_of_week,
       CASE WHEN error IS NULL THEN CASE WHEN isnan(try_cast(trim(j->>'$."hour_of_day"') AS DOUBLE)) THEN NULL ELSE try_cast(trim(j->>'$."hour_of_day"') AS DOUBLE) END END AS hour_of_day,
       CASE WHEN error IS NULL THEN len(list_filter(['source', 'destination', 'traffic_distance_m', 'traffic_duration_min', 'temp', 'tempmin', 'tempmax', 'humidity', 'windspeed', 'conditions', 'is_weekend', 'traffic_pressure', 'traffic_efficiency', 'day_of_week', 'hour_of_day'], lambda k: NOT list_contains(json_keys(j), k))) END::INT AS n_absent,
       error
FROM c
