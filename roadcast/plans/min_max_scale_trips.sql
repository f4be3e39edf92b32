-- Every numeric trip column but route_id scaled to [0, 1]; a constant column gives 0.
SELECT trip_id, route_id,
  CASE WHEN max(traffic_distance_m) OVER () = min(traffic_distance_m) OVER () THEN CASE WHEN traffic_distance_m IS NOT NULL THEN 0.0 END ELSE (traffic_distance_m - min(traffic_distance_m) OVER ()) / (max(traffic_distance_m) OVER () - min(traffic_distance_m) OVER ()) END AS traffic_distance_m,
  CASE WHEN max(traffic_duration_min) OVER () = min(traffic_duration_min) OVER () THEN CASE WHEN traffic_duration_min IS NOT NULL THEN 0.0 END ELSE (traffic_duration_min - min(traffic_duration_min) OVER ()) / (max(traffic_duration_min) OVER () - min(traffic_duration_min) OVER ()) END AS traffic_duration_min,
  CASE WHEN max(temp) OVER () = min(temp) OVER () THEN CASE WHEN temp IS NOT NULL THEN 0.0 END ELSE (temp - min(temp) OVER ()) / (max(temp) OVER () - min(temp) OVER ()) END AS temp,
  CASE WHEN max(tempmin) OVER () = min(tempmin) OVER () THEN CASE WHEN tempmin IS NOT NULL THEN 0.0 END ELSE (tempmin - min(tempmin) OVER ()) / (max(tempmin) OVER () - min(tempmin) OVER ()) END AS tempmin,
  CASE WHEN max(tempmax) OVER () = min(tempmax) OVER () THEN CASE WHEN tempmax IS NOT NULL THEN 0.0 END ELSE (tempmax - min(tempmax) OVER ()) / (max(tempmax) OVER () - min(tempmax) OVER ()) END AS tempmax,
  CASE WHEN max(humidity) OVER () = min(humidity) OVER () THEN CASE WHEN humidity IS NOT NULL THEN 0.0 END ELSE (humidity - min(humidity) OVER ()) / (max(humidity) OVER () - min(humidity) OVER ()) END AS humidity,
  CASE WHEN max(windspeed) OVER () = min(windspeed) OVER () THEN CASE WHEN windspeed IS NOT NULL THEN 0.0 END ELSE (windspeed - min(windspeed) OVER ()) / (max(windspeed) OVER () - min(windspeed) OVER ()) END AS windspeed,
  CASE WHEN max(conditions) OVER () = min(conditions) OVER () THEN CASE WHEN conditions IS NOT NULL THEN 0.0 END ELSE (conditions - min(conditions) OVER ())::DOUBLE / (max(conditions) OVER () - min(conditions) OVER ()) END AS conditions,
  CASE WHEN max(is_weekend) OVER () = min(is_weekend) OVER () THEN CASE WHEN is_weekend IS NOT NULL THEN 0.0 END ELSE (is_weekend - min(is_weekend) OVER ())::DOUBLE / (max(is_weekend) OVER () - min(is_weekend) OVER ()) END AS is_weekend,
  CASE WHEN max(traffic_pressure) OVER () = min(traffic_pressure) OVER () THEN CASE WHEN traffic_pressure IS NOT NULL THEN 0.0 END ELSE (traffic_pressure - min(traffic_pressure) OVER ()) / (max(traffic_pressure) OVER () - min(traffic_pressure) OVER ()) END AS traffic_pressure,
  CASE WHEN max(traffic_efficiency) OVER () = min(traffic_efficiency) OVER () THEN CASE WHEN traffic_efficiency IS NOT NULL THEN 0.0 END ELSE (traffic_efficiency - min(traffic_efficiency) OVER ()) / (max(traffic_efficiency) OVER () - min(traffic_efficiency) OVER ()) END AS traffic_efficiency,
  CASE WHEN max(day_of_week) OVER () = min(day_of_week) OVER () THEN CASE WHEN day_of_week IS NOT NULL THEN 0.0 END ELSE (day_of_week - min(day_of_week) OVER ())::DOUBLE / (max(day_of_week) OVER () - min(day_of_week) OVER ()) END AS day_of_week,
  CASE WHEN max(hour_of_day) OVER () = min(hour_of_day) OVER () THEN CASE WHEN hour_of_day IS NOT NULL THEN 0.0 END ELSE (hour_of_day - min(hour_of_day) OVER ())::DOUBLE / (max(hour_of_day) OVER () - min(hour_of_day) OVER ()) END AS hour_of_day
FROM trips
