-- Per parsed route with at least one id: length over consecutive pairs (least non-null edge length,
-- missing adds 0), mean edge length, intersections (street_count >= 3), complexity, street counts, ends.
WITH r AS (
  SELECT plan_id, source, destination, route_id, try_cast(node_sequence AS BIGINT[]) AS seq FROM route_paths
  WHERE regexp_full_match(node_sequence, '\s*\[\s*(-?[0-9]+(\s*,\s*-?[0-9]+)*)?\s*\]\s*')),
rr AS (SELECT * FROM r WHERE seq IS NOT NULL AND len(seq) >= 1),
e AS (SELECT u, v, min(length) AS length FROM road_edges WHERE length IS NOT NULL AND NOT isnan(length) GROUP BY 1, 2),
st AS (SELECT plan_id, seq[i] AS a, seq[i + 1] AS b
       FROM (SELECT plan_id, seq, unnest(range(1, len(seq))) AS i FROM rr WHERE len(seq) >= 2)),
tot AS (SELECT plan_id, sum(coalesce(round(e.length * 1000)::BIGINT, 0)) AS mm
        FROM st LEFT JOIN e ON e.u = st.a AND e.v = st.b GROUP BY plan_id),
nd AS (SELECT x.plan_id, x.i, n.lat, n.lon, n.street_count
       FROM (SELECT plan_id, seq, unnest(range(1, len(seq) + 1)) AS i FROM rr) x
       JOIN road_nodes n ON n.node_id = x.seq[x.i]),
ag AS (SELECT plan_id, count(*) AS found, count(*) FILTER (WHERE street_count >= 3) AS n_int,
              avg(street_count) AS avg_sc, arg_min(lat, i) AS start_lat, arg_min(lon, i) AS start_lon,
              arg_max(lat, i) AS end_lat, arg_max(lon, i) AS end_lon
       FROM nd GROUP BY plan_id)
SELECT rr.plan_id, rr.source, rr.destination, rr.route_id,
       (floor((coalesce(tot.mm, 0) + 5) / 10) / 100.0)::DOUBLE AS total_distance_m,
       CASE WHEN len(rr.seq) >= 2 THEN (floor((coalesce(tot.mm, 0) + 5) / 10) / 100.0) / (len(rr.seq) - 1) END AS avg_edge_length_m,
       coalesce(ag.n_int, 0)::INT AS num_intersections,
       CASE WHEN coalesce(ag.found, 0) > 0 THEN ag.n_int::DOUBLE / ag.found END AS route_complexity,
       ag.avg_sc::DOUBLE AS avg_street_count, ag.start_lat, ag.start_lon, ag.end_lat, ag.end_lon
FROM rr LEFT JOIN tot USING (plan_id) LEFT JOIN ag USING (plan_id)
