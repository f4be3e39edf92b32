-- The twenty routes with the highest mean trip duration.
WITH m AS (SELECT route_id, avg(traffic_duration_min) AS mean_duration_min FROM trips GROUP BY 1)
SELECT (row_number() OVER (ORDER BY mean_duration_min DESC NULLS LAST, route_id))::INT AS position,
       route_id, mean_duration_min
FROM m ORDER BY position LIMIT 20
