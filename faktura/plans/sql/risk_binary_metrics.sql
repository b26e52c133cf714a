-- Threshold metrics of the risk score at 0.5.
WITH c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE y = 1) AS p,
         count(*) FILTER (WHERE score >= 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE score >= 0.5 AND y = 0) AS fp,
         count(*) FILTER (WHERE score < 0.5 AND y = 0) AS tn
  FROM ({{risk_eval_rows}})
), m AS (
  SELECT *, CASE WHEN p > 0 THEN tp / p ELSE 0.0 END AS recall,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN n - p > 0 THEN tn / (n - p) END AS spec
  FROM c
)
SELECT CAST(n AS BIGINT) AS rows, CAST(p AS BIGINT) AS positives, recall, precision,
       CASE WHEN recall + precision > 0 THEN 2 * recall * precision / (recall + precision) ELSE 0.0 END AS f1,
       CASE WHEN p > 0 AND n - p > 0 THEN (recall + spec) / 2 WHEN p > 0 THEN recall ELSE spec END AS balanced_accuracy
FROM m
