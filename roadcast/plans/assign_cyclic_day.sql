-- Position in collection order over distinct obs_id rows and a repeating day 1..7.
WITH o AS (SELECT DISTINCT obs_id, collected_at FROM observations),
p AS (SELECT obs_id, (row_number() OVER (ORDER BY collected_at, obs_id) - 1)::BIGINT AS position FROM o)
SELECT obs_id, position, (position % 7 + 1)::INT AS day FROM p
