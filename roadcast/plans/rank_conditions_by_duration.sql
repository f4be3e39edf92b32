-- Severity codes ranked 0.. by ascending mean trip duration, ties to the smaller code.
WITH g AS (SELECT conditions, count(*)::BIGINT AS n_rows, avg(traffic_duration_min) AS mean_duration_min
           FROM trips GROUP BY 1)
SELECT conditions, n_rows, mean_duration_min,
       (row_number() OVER (ORDER BY mean_duration_min NULLS LAST, conditions) - 1)::INT AS rank
FROM g
