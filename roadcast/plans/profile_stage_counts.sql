-- Rows and destinations left after each cumulative cleaning stage.
WITH r AS (
  SELECT * REPLACE (
    CASE WHEN isnan(try_cast(trim(traffic_distance_m) AS DOUBLE)) THEN NULL
         ELSE try_cast(trim(traffic_distance_m) AS DOUBLE) END AS traffic_distance_m,
    CASE WHEN isnan(traffic_duration_min) THEN NULL ELSE traffic_duration_min END AS traffic_duration_min)
  FROM observations
), h AS (SELECT * FROM r WHERE traffic_distance_m IS NOT NULL AND traffic_duration_min IS NOT NULL),
p AS (SELECT * FROM h WHERE traffic_distance_m > 0 AND traffic_duration_min > 0),
d AS (SELECT min(obs_id) AS obs_id, route_id, source, destination, positions_sampled, traffic_distance_m,
             traffic_duration_min, no_traffic_duration_min, date, temp, tempmin, tempmax, humidity,
             windspeed, precip, conditions, collected_at FROM p GROUP BY ALL),
q AS (SELECT destination FROM d WHERE destination IS NOT NULL GROUP BY destination
      HAVING count(DISTINCT traffic_distance_m) > 1 OR count(DISTINCT traffic_duration_min) > 1),
v AS (SELECT * FROM d WHERE destination IN (SELECT destination FROM q) OR NOT EXISTS (SELECT 1 FROM q))
SELECT 1 AS step, 'read' AS stage, count(*)::BIGINT AS n_rows, count(DISTINCT destination)::BIGINT AS n_destinations FROM r
UNION ALL SELECT 2, 'has_measures', count(*), count(DISTINCT destination) FROM h
UNION ALL SELECT 3, 'positive', count(*), count(DISTINCT destination) FROM p
UNION ALL SELECT 4, 'deduplicated', count(*), count(DISTINCT destination) FROM d
UNION ALL SELECT 5, 'varying', count(*), count(DISTINCT destination) FROM v
