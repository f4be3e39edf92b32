-- Rows equal in every column but obs_id collapse to one row carrying the smallest obs_id.
SELECT min(obs_id) AS obs_id, route_id, source, destination, positions_sampled, traffic_distance_m,
       traffic_duration_min, no_traffic_duration_min, date, temp, tempmin, tempmax, humidity,
       windspeed, precip, conditions, collected_at
FROM observations
GROUP BY ALL
