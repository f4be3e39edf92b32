-- Missing weather values filled with the column mean over all trips.
SELECT trip_id,
       coalesce(temp, avg(temp) OVER ()) AS temp,
       coalesce(humidity, avg(humidity) OVER ()) AS humidity,
       coalesce(windspeed, avg(windspeed) OVER ()) AS windspeed
FROM trips
