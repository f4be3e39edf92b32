-- Accuracy and support-weighted precision, recall and F1 per model version.
WITH m AS (SELECT s.model_version AS mv, t.route_id AS y, s.predicted_route_id AS p
           FROM scored_trips s JOIN trips t USING (trip_id)),
cls AS (SELECT mv, y AS c FROM m UNION SELECT mv, p FROM m),
pc AS (
  SELECT cls.mv, cls.c,
         (SELECT count(*) FROM m WHERE m.mv = cls.mv AND m.y = cls.c AND m.p = cls.c) AS tp,
         (SELECT count(*) FROM m WHERE m.mv = cls.mv AND m.p = cls.c) AS np,
         (SELECT count(*) FROM m WHERE m.mv = cls.mv AND m.y = cls.c) AS nt
  FROM cls),
f AS (SELECT *, CASE WHEN np > 0 THEN tp::DOUBLE / np ELSE 0 END AS pr,
                CASE WHEN nt > 0 THEN tp::DOUBLE / nt ELSE 0 END AS rc FROM pc),
g AS (SELECT *, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1 FROM f)
SELECT mv AS model_version, sum(nt)::BIGINT AS n_rows, sum(tp)::DOUBLE / sum(nt) AS accuracy,
       sum(pr * nt) / sum(nt) AS weighted_precision, sum(rc * nt) / sum(nt) AS weighted_recall,
       sum(f1 * nt) / sum(nt) AS weighted_f1
FROM g GROUP BY mv
