-- Stored payloads counted by kind and outcome, with day totals and missing free-flow times.
WITH wb AS (SELECT status, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM weather_payloads),
w AS (
  SELECT CASE WHEN status <> 200 THEN 'http_error'
              WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
              WHEN json_type(json_extract(j, '$.days')) IS DISTINCT FROM 'ARRAY'
                   OR json_array_length(json_extract(j, '$.days')) = 0 THEN 'empty'
              ELSE 'ok' END AS outcome, j
  FROM wb),
tb AS (SELECT status, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM traffic_payloads),
t AS (
  SELECT CASE WHEN status <> 200 THEN 'http_error'
              WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
              WHEN json_type(json_extract(j, '$.routes[0].summary')) IS DISTINCT FROM 'OBJECT' THEN 'empty'
              ELSE 'ok' END AS outcome, j
  FROM tb)
SELECT 'weather' AS kind, outcome, count(*)::BIGINT AS payloads,
       coalesce(sum(CASE WHEN outcome = 'ok' THEN json_array_length(json_extract(j, '$.days')) ELSE 0 END), 0)::BIGINT AS days,
       0::BIGINT AS free_flow_missing
FROM w GROUP BY outcome
UNION ALL
SELECT 'traffic', outcome, count(*)::BIGINT, 0::BIGINT,
       count(*) FILTER (WHERE outcome = 'ok'
         AND (j->>'$.routes[0].summary.noTrafficTravelTimeInSeconds') IS NULL)::BIGINT
FROM t GROUP BY outcome
