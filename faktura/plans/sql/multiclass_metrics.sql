-- Accuracy, macro scores over labels seen as actual or predicted, weighted F1, F2, balanced accuracy.
WITH e AS (SELECT * FROM ({{action_eval_rows}})),
labels AS (SELECT actual AS label FROM e UNION SELECT predicted FROM e),
per AS (
  SELECT l.label,
         count(*) FILTER (WHERE e.actual = l.label AND e.predicted = l.label) AS tp,
         count(*) FILTER (WHERE e.predicted = l.label) AS pred,
         count(*) FILTER (WHERE e.actual = l.label) AS support
  FROM labels l LEFT JOIN e ON e.actual = l.label OR e.predicted = l.label
  GROUP BY l.label
), m AS (
  SELECT *, CASE WHEN pred > 0 THEN tp / pred ELSE 0.0 END AS p,
            CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS r FROM per
), f AS (
  SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1,
            CASE WHEN p + r > 0 THEN 5 * p * r / (4 * p + r) ELSE 0.0 END AS f2 FROM m
)
SELECT sum(tp) / sum(support) AS accuracy, avg(p) AS macro_precision, avg(r) AS macro_recall, avg(f1) AS macro_f1,
       avg(f2) AS macro_f2, sum(f1 * support) / sum(support) AS weighted_f1,
       avg(r) FILTER (WHERE support > 0) AS balanced_accuracy
FROM f
