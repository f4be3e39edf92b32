-- Population stability index of each numeric request field against the training trips, by week.
WITH names AS (SELECT unnest(['traffic_distance_m', 'traffic_duration_min', 'temp', 'tempmin', 'tempmax', 'humidity',
                              'windspeed', 'conditions', 'is_weekend', 'traffic_pressure', 'traffic_efficiency',
                              'day_of_week', 'hour_of_day']) AS feature),
wide AS (SELECT to_json(trips) AS j FROM trips),
t AS (SELECT feature, (j->>feature)::DOUBLE AS v FROM wide, names WHERE (j->>feature) IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY v) AS pos, count(*) OVER (PARTITION BY feature) AS n
      FROM t WHERE NOT isnan(v)),
l AS (SELECT feature, min(v) AS least, max(v) AS greatest,
             list_sort(list(DISTINCT v) FILTER (WHERE list_contains(
               list_transform(range(1, 10), lambda i: (i * n + 9) // 10), pos))) AS limits
      FROM k GROUP BY feature),
b AS (SELECT DISTINCT request_id, received_at, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM route_requests),
x AS (SELECT feature, date_trunc('week', received_at)::DATE AS week_start, try_cast(trim(j->>feature) AS DOUBLE) AS v
      FROM b, names WHERE json_type(j) = 'OBJECT' AND json_type(j->feature) <> 'BOOLEAN'),
r AS (SELECT * FROM x WHERE isfinite(v)),
p AS (SELECT feature, len(list_filter(limits, lambda z: z < v)) AS bin, count(*) AS c FROM k JOIN l USING (feature) GROUP BY ALL),
q AS (SELECT feature, week_start, len(list_filter(limits, lambda z: z < v)) AS bin, count(*) AS c
      FROM r JOIN l USING (feature) GROUP BY ALL),
w AS (SELECT feature, week_start, count(*) AS n_values, avg((v < least OR v > greatest)::INT) AS outside_share
      FROM r JOIN l USING (feature) GROUP BY ALL),
g AS (SELECT w.*, unnest(range(0, len(limits) + 1)) AS bin FROM w JOIN l USING (feature)),
s AS (SELECT g.*, greatest(coalesce(p.c, 0) / (SELECT count(*) FROM k WHERE k.feature = g.feature), 0.0001) AS ps,
             greatest(coalesce(q.c, 0) / g.n_values, 0.0001) AS qs
      FROM g LEFT JOIN p USING (feature, bin) LEFT JOIN q USING (feature, week_start, bin))
SELECT feature, week_start, any_value(n_values) AS n_values, sum((qs - ps) * ln(qs / ps)) AS psi,
       any_value(outside_share) AS outside_share
FROM s GROUP BY feature, week_start
