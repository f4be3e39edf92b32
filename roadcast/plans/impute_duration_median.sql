-- Missing or NaN durations filled with the exact median duration over distinct obs_id rows.
WITH o AS (SELECT DISTINCT obs_id,
             CASE WHEN isnan(traffic_duration_min) THEN NULL ELSE traffic_duration_min END AS d
           FROM observations)
SELECT obs_id, coalesce(d, (SELECT median(d) FROM o))::DOUBLE AS traffic_duration_min FROM o
