-- Rows holding at least 11 of the 16 value columns, with their value count.
WITH c AS (
  SELECT obs_id,
    ((route_id IS NOT NULL)::INT + (source IS NOT NULL)::INT + (destination IS NOT NULL)::INT
     + (positions_sampled IS NOT NULL)::INT + (traffic_distance_m IS NOT NULL)::INT
     + (traffic_duration_min IS NOT NULL)::INT + (no_traffic_duration_min IS NOT NULL)::INT
     + (date IS NOT NULL)::INT + (temp IS NOT NULL)::INT + (tempmin IS NOT NULL)::INT
     + (tempmax IS NOT NULL)::INT + (humidity IS NOT NULL)::INT + (windspeed IS NOT NULL)::INT
     + (precip IS NOT NULL)::INT + (conditions IS NOT NULL)::INT + (collected_at IS NOT NULL)::INT)::INT AS n_values
  FROM observations)
SELECT obs_id, n_values FROM c WHERE n_values >= 11
