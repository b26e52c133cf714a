-- Count-only precision and recall at k.
WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = 1) AS p FROM ({{risk_eval_rows}})),
ks AS (SELECT unnest([0.05, 0.10, 0.20]::DOUBLE[]) AS k),
x AS (SELECT k, n, p, greatest(1, CAST(ceil(n * k) AS BIGINT)) AS lim FROM ks, c)
SELECT k, lim AS "limit",
       CASE WHEN p > 0 THEN least(p, lim) / lim ELSE 0.0 END AS precision,
       CASE WHEN p > 0 THEN least(p, lim) / p ELSE 0.0 END AS recall,
       CASE WHEN p > 0 THEN (least(p, lim) / lim) / (p / n) END AS lift
FROM x
