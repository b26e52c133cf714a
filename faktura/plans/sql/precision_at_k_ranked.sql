-- True ranked precision, recall and lift of the top share k.
WITH r AS (SELECT *, row_number() OVER (ORDER BY score DESC, row_id DESC) AS rk FROM ({{risk_eval_rows}})),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = 1) AS p FROM r),
ks AS (SELECT unnest([0.05, 0.10, 0.20]::DOUBLE[]) AS k),
b AS (SELECT k, greatest(1, CAST(ceil(n * k) AS BIGINT)) AS lim, n, p FROM ks, c),
h AS (SELECT b.k, b.lim, b.n, b.p, count(*) FILTER (WHERE r.y = 1) AS hits FROM b JOIN r ON r.rk <= b.lim
      GROUP BY b.k, b.lim, b.n, b.p)
SELECT k, lim AS "limit", CAST(hits AS BIGINT) AS hits, hits / lim AS precision,
       CASE WHEN p > 0 THEN hits / p ELSE 0.0 END AS recall,
       CASE WHEN p > 0 THEN (hits / lim) / (p / n) END AS lift
FROM h
