-- Per route and weekday means, and the duration relative to the route's mean over all its trips.
WITH t AS (
  SELECT DISTINCT route_id, source, destination, variant, traffic_distance_m, traffic_duration_min,
         temp, tempmin, tempmax, humidity, windspeed, conditions, is_weekend, traffic_pressure,
         traffic_efficiency, day_of_week, hour_of_day, started_at
  FROM trips
), r AS (SELECT route_id, avg(traffic_duration_min) AS route_mean FROM t GROUP BY 1)
SELECT t.route_id, t.day_of_week, count(*)::BIGINT AS n_trips,
       avg(traffic_duration_min) AS mean_duration_min, avg(traffic_pressure) AS mean_pressure,
       avg(traffic_duration_min) / any_value(r.route_mean) AS duration_index
FROM t JOIN r USING (route_id) GROUP BY 1, 2
