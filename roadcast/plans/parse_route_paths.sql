-- Route plans whose node-sequence text is a JSON array of integers, parsed in text order.
WITH r AS (
  SELECT *, try_cast(node_sequence AS BIGINT[]) AS seq FROM route_paths
  WHERE regexp_full_match(node_sequence, '\s*\[\s*(-?[0-9]+(\s*,\s*-?[0-9]+)*)?\s*\]\s*'))
SELECT plan_id, source, destination, route_id, seq AS node_sequence, len(seq)::INT AS n_nodes, collected_at
FROM r WHERE seq IS NOT NULL
