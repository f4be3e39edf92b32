-- Distance in km, speed and efficiency per trip; division by zero gives null.
SELECT trip_id,
       traffic_distance_m / 1000.0 AS distance_km,
       CASE WHEN traffic_duration_min <> 0 THEN traffic_distance_m / traffic_duration_min * 60.0 / 1000.0 END AS speed_kmph,
       CASE WHEN traffic_duration_min <> 0 THEN traffic_distance_m / traffic_duration_min END AS m_per_min,
       CASE WHEN traffic_duration_min <> 0 THEN traffic_distance_m / 1000.0 / traffic_duration_min END AS km_per_min
FROM trips
