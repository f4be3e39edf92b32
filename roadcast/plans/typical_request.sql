-- Exact medians of every numeric trip feature.
SELECT median(traffic_distance_m)::DOUBLE AS traffic_distance_m,
       median(traffic_duration_min)::DOUBLE AS traffic_duration_min,
       median(temp)::DOUBLE AS temp, median(tempmin)::DOUBLE AS tempmin, median(tempmax)::DOUBLE AS tempmax,
       median(humidity)::DOUBLE AS humidity, median(windspeed)::DOUBLE AS windspeed,
       median(conditions)::DOUBLE AS conditions, median(is_weekend)::DOUBLE AS is_weekend,
       median(traffic_pressure)::DOUBLE AS traffic_pressure,
       median(traffic_efficiency)::DOUBLE AS traffic_efficiency,
       median(day_of_week)::DOUBLE AS day_of_week, median(hour_of_day)::DOUBLE AS hour_of_day
FROM trips
