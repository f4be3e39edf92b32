-- Per route: rows and the class-balancing weight n / (classes x rows).
WITH c AS (SELECT route_id, count(*)::BIGINT AS n_rows FROM trips GROUP BY 1)
SELECT route_id, n_rows, (sum(n_rows) OVER ())::DOUBLE / (count(*) OVER () * n_rows) AS weight FROM c
