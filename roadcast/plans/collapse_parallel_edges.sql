-- The shortest edge per directed (u, v), a null length counting as infinite, ties to the smaller edge_key.
SELECT u, v, edge_key, length, highway, oneway, name, maxspeed FROM (
  SELECT *, row_number() OVER (PARTITION BY u, v ORDER BY coalesce(length, 'inf'::DOUBLE), edge_key) AS r
  FROM road_edges) WHERE r = 1
