-- Edges whose two end nodes lie in the box of half-size 15 km around the hub place.
WITH h AS (SELECT lat, lon FROM places WHERE kind = 'hub'),
inside AS (
  SELECT n.node_id FROM road_nodes n, h
  WHERE abs(n.lat - h.lat) <= 15000 / 111195.0
    AND abs(n.lon - h.lon) <= 15000 / (111195.0 * cos(radians(h.lat))))
SELECT e.u, e.v, e.edge_key, e.length, e.highway, e.oneway, e.name, e.maxspeed
FROM road_edges e
WHERE e.u IN (SELECT node_id FROM inside) AND e.v IN (SELECT node_id FROM inside)
