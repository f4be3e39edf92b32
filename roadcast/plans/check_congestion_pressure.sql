-- Recomputed congestion pressure and whether the stored value agrees.
WITH e AS (
  SELECT trip_id, traffic_pressure,
         CASE WHEN hour_of_day IS NULL THEN NULL ELSE
           round_even(traffic_duration_min / greatest(0.1, traffic_distance_m / 1000.0)
             * (1 + 0.25 * conditions)
             * (1 + 0.2 * CASE WHEN hour_of_day BETWEEN 7 AND 10 OR hour_of_day BETWEEN 17 AND 20 THEN 1 ELSE 0 END)
             * CASE variant WHEN 'A' THEN 8.0 WHEN 'B' THEN 12.0 WHEN 'C' THEN 18.0 END / 5, 3) END AS expected_pressure
  FROM trips)
SELECT trip_id, expected_pressure::DOUBLE AS expected_pressure,
       abs(expected_pressure - traffic_pressure) <= 0.01 * abs(traffic_pressure) + 0.002 AS matches
FROM e
