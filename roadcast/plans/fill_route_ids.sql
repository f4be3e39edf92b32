-- Route ids carried forward in collection order; leading gaps take the first known id.
WITH o AS (SELECT DISTINCT obs_id, route_id, collected_at FROM observations)
SELECT obs_id, coalesce(
  last_value(route_id IGNORE NULLS) OVER (ORDER BY collected_at, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  first_value(route_id IGNORE NULLS) OVER (ORDER BY collected_at, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))::INT AS route_id
FROM o
