-- Population z-scores of the trip features; a zero deviation counts as 1.
SELECT trip_id,
  (traffic_distance_m - avg(traffic_distance_m) OVER ()) / coalesce(nullif(stddev_pop(traffic_distance_m) OVER (), 0), 1) AS traffic_distance_m,
  (traffic_duration_min - avg(traffic_duration_min) OVER ()) / coalesce(nullif(stddev_pop(traffic_duration_min) OVER (), 0), 1) AS traffic_duration_min,
  (temp - avg(temp) OVER ()) / coalesce(nullif(stddev_pop(temp) OVER (), 0), 1) AS temp,
  (humidity - avg(humidity) OVER ()) / coalesce(nullif(stddev_pop(humidity) OVER (), 0), 1) AS humidity,
  (windspeed - avg(windspeed) OVER ()) / coalesce(nullif(stddev_pop(windspeed) OVER (), 0), 1) AS windspeed,
  (traffic_pressure - avg(traffic_pressure) OVER ()) / coalesce(nullif(stddev_pop(traffic_pressure) OVER (), 0), 1) AS traffic_pressure,
  (traffic_efficiency - avg(traffic_efficiency) OVER ()) / coalesce(nullif(stddev_pop(traffic_efficiency) OVER (), 0), 1) AS traffic_efficiency,
  (hour_of_day - avg(hour_of_day) OVER ()) / coalesce(nullif(stddev_pop(hour_of_day) OVER (), 0), 1) AS hour_of_day
FROM trips
