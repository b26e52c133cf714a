-- Per-action precision, recall, F1 and support with macro and weighted averages.
WITH e AS (SELECT * FROM ({{action_eval_rows}})),
per AS (
  SELECT c.label,
         count(*) FILTER (WHERE e.actual = c.label AND e.predicted = c.label) AS tp,
         count(*) FILTER (WHERE e.predicted = c.label) AS pred,
         count(*) FILTER (WHERE e.actual = c.label) AS support
  FROM action_catalog c LEFT JOIN e ON e.actual = c.label OR e.predicted = c.label
  GROUP BY c.label
), m AS (
  SELECT label, support,
         CASE WHEN pred > 0 THEN tp / pred ELSE 0.0 END AS p,
         CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS r
  FROM per
), f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1 FROM m)
SELECT label, p AS precision, r AS recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f1), CAST(sum(support) AS BIGINT) FROM f
UNION ALL
SELECT 'weighted avg', COALESCE(sum(p * support) / sum(support), 0.0), COALESCE(sum(r * support) / sum(support), 0.0),
       COALESCE(sum(f1 * support) / sum(support), 0.0), CAST(sum(support) AS BIGINT) FROM f
