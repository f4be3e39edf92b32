-- Mean duration over base duration at each level of weather, peak hour and weekend, relative to level 0.
WITH t AS (SELECT DISTINCT * EXCLUDE (trip_id) FROM trips),
r AS (
  SELECT c.variant, t.conditions, t.hour_of_day AS h, t.day_of_week AS d,
         t.traffic_duration_min / c.base_duration_min AS ratio
  FROM t JOIN route_catalog c USING (route_id) WHERE c.base_duration_min > 0),
l AS (
  SELECT 'weather' AS factor, variant, conditions AS level, ratio FROM r
  UNION ALL SELECT 'peak', variant, (h BETWEEN 7 AND 10 OR h BETWEEN 17 AND 20)::INT, ratio FROM r WHERE h IS NOT NULL
  UNION ALL SELECT 'weekend', variant, coalesce(d IN (6, 7), false)::INT, ratio FROM r),
m AS (SELECT factor, variant, level, count(*) AS n_trips, avg(ratio) AS mean FROM l GROUP BY ALL)
SELECT m.factor, m.variant, m.level, m.n_trips, m.mean / z.mean AS multiplier
FROM m LEFT JOIN m z ON z.factor = m.factor AND z.variant = m.variant AND z.level = 0
