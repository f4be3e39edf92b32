-- Peak flag and part of day per trip.
SELECT trip_id,
       CASE WHEN hour_of_day BETWEEN 7 AND 10 OR hour_of_day BETWEEN 17 AND 20 THEN 1 ELSE 0 END AS is_peak,
       CASE WHEN hour_of_day >= 5 AND hour_of_day < 12 THEN 0
            WHEN hour_of_day >= 12 AND hour_of_day < 17 THEN 1
            WHEN hour_of_day >= 17 AND hour_of_day < 21 THEN 2 ELSE 3 END AS day_part
FROM trips
