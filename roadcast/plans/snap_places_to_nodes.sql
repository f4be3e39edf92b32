-- Nearest road node to every place by haversine distance on a 6,371,009 m sphere, ties to the smaller id.
WITH d AS (
  SELECT p.place_name, n.node_id,
         2 * 6371009 * asin(sqrt(least(1, pow(sin(radians(n.lat - p.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(n.lat)) * pow(sin(radians(n.lon - p.lon) / 2), 2)))) AS dist
  FROM places p, road_nodes n)
SELECT place_name, arg_min(node_id, (dist, node_id)) AS node_id, min(dist) AS snap_distance_m
FROM d GROUP BY place_name
