-- Stored predictions paired with the trip's true route, counted per model version and cell.
SELECT s.model_version, t.route_id AS actual, s.predicted_route_id AS predicted, count(*)::BIGINT AS n
FROM scored_trips s JOIN trips t USING (trip_id)
GROUP BY 1, 2, 3
