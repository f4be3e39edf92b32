-- Value domains of the text columns, numbered in code-point order with null last.
WITH s AS (
  SELECT 'source' AS column_name, source AS value FROM observations
  UNION ALL SELECT 'destination', destination FROM observations
  UNION ALL SELECT 'conditions', conditions FROM observations
), c AS (SELECT column_name, value, count(*)::BIGINT AS n_rows FROM s GROUP BY ALL)
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary" NULLS LAST) - 1)::INT AS ordinal,
       value, n_rows
FROM c
