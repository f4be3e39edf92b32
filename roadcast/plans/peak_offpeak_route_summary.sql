-- Per route and peak flag over trips counted once when equal in every column but trip_id.
WITH t AS (
  SELECT DISTINCT route_id, source, destination, variant, traffic_distance_m, traffic_duration_min,
         temp, tempmin, tempmax, humidity, windspeed, conditions, is_weekend, traffic_pressure,
         traffic_efficiency, day_of_week, hour_of_day, started_at
  FROM trips
)
SELECT route_id,
       CASE WHEN hour_of_day BETWEEN 7 AND 10 OR hour_of_day BETWEEN 17 AND 20 THEN 1 ELSE 0 END AS is_peak,
       count(*)::BIGINT AS n_trips,
       avg(traffic_duration_min) AS mean_duration_min,
       avg(traffic_pressure) AS mean_pressure,
       avg(traffic_efficiency) AS mean_efficiency
FROM t GROUP BY 1, 2
