-- Mixed-format observation dates parsed, with weekday, weekend flag, month and day.
WITH o AS (SELECT DISTINCT obs_id, trim(date) AS t FROM observations),
p AS (
  SELECT obs_id, coalesce(
    CASE WHEN regexp_full_match(t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(t, '%d-%m-%Y')::DATE END,
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d')::DATE END) AS date
  FROM o)
SELECT obs_id, date, (isodow(date) - 1)::INT AS weekday, isodow(date)::INT AS day_of_week,
       CASE WHEN isodow(date) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       month(date)::INT AS month, day(date)::INT AS day
FROM p
