-- TP/FP precision over the last seven days before 2026-02-01 and overall.
WITH marked AS (SELECT * FROM ({{clean_ledger}}) WHERE feedback IN ('TP', 'FP')),
counts AS (
  SELECT 'last_7_days' AS period,
         count(*) FILTER (WHERE feedback = 'TP' AND "timestamp" >= TIMESTAMP '2026-01-25 00:00:00') AS tp,
         count(*) FILTER (WHERE feedback = 'FP' AND "timestamp" >= TIMESTAMP '2026-01-25 00:00:00') AS fp
  FROM marked
  UNION ALL
  SELECT 'overall', count(*) FILTER (WHERE feedback = 'TP'), count(*) FILTER (WHERE feedback = 'FP') FROM marked
)
SELECT period, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tp + fp AS BIGINT) AS total,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fp > 0 THEN fp / (tp + fp) END AS false_positive_rate
FROM counts
