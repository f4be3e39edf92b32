-- Catalog names of each stored prediction's route, 'UNKNOWN' without a match.
SELECT s.score_id, s.predicted_route_id, coalesce(c.source, 'UNKNOWN') AS source,
       coalesce(c.destination, 'UNKNOWN') AS destination
FROM scored_trips s LEFT JOIN route_catalog c ON c.route_id = s.predicted_route_id
