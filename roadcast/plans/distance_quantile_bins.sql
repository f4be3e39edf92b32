-- Whole-table distance rank (ties by trip_id) cut into four quantile bins.
WITH r AS (SELECT trip_id, row_number() OVER (ORDER BY traffic_distance_m, trip_id) AS distance_rank,
                  count(*) OVER () AS n FROM trips)
SELECT trip_id, distance_rank::BIGINT AS distance_rank,
       CASE WHEN n <= 1 THEN 0
            ELSE greatest(0, ceil(4.0 * (distance_rank - 1) / (n - 1)) - 1) END::INT AS distance_bin
FROM r
