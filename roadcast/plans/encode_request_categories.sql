-- Origin and destination codes of each valid request from sorted vocabularies of the trips' texts.
WITH vs AS (SELECT value, (row_number() OVER (ORDER BY value) - 1)::INT AS code
            FROM (SELECT DISTINCT source AS value FROM trips WHERE source IS NOT NULL)),
vd AS (SELECT value, (row_number() OVER (ORDER BY value) - 1)::INT AS code
       FROM (SELECT DISTINCT destination AS value FROM trips WHERE destination IS NOT NULL)),
r AS (SELECT DISTINCT request_id, body FROM route_requests),
b AS (SELECT request_id, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM r
      WHERE body IS NOT NULL AND trim(body) <> ''),
ok AS (SELECT request_id, j->>'$.source' AS s, j->>'$.destination' AS d FROM b
       WHERE json_type(j) = 'OBJECT' AND len(json_keys(j)) > 0)
SELECT ok.request_id, coalesce(vs.code, 0) AS source_code, coalesce(vd.code, 0) AS destination_code,
       (vs.code IS NULL OR vd.code IS NULL) AS unseen
FROM ok LEFT JOIN vs ON vs.value = ok.s LEFT JOIN vd ON vd.value = ok.d
