-- Rows of destinations with more than one distinct distance or duration; all rows if none qualifies.
WITH r AS (
  SELECT obs_id, destination, traffic_distance_m, traffic_duration_min,
         CASE WHEN isnan(try_cast(trim(traffic_distance_m) AS DOUBLE)) THEN NULL
              ELSE try_cast(trim(traffic_distance_m) AS DOUBLE) END AS d,
         CASE WHEN isnan(traffic_duration_min) THEN NULL ELSE traffic_duration_min END AS t
  FROM observations
), q AS (
  SELECT destination FROM r WHERE destination IS NOT NULL
  GROUP BY destination HAVING count(DISTINCT d) > 1 OR count(DISTINCT t) > 1
)
SELECT obs_id, destination, traffic_distance_m, traffic_duration_min FROM r
WHERE destination IN (SELECT destination FROM q) OR NOT EXISTS (SELECT 1 FROM q)
