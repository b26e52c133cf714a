-- Net benefit of reviewing the top share k by risk score (review 50, miss 500).
WITH r AS (SELECT *, row_number() OVER (ORDER BY score DESC, row_id DESC) AS rk FROM ({{risk_eval_rows}})),
ks AS (SELECT unnest([0.05, 0.10, 0.20]::DOUBLE[]) AS k),
b AS (SELECT k, greatest(1, CAST(ceil((SELECT count(*) FROM r) * k) AS BIGINT)) AS budget FROM ks)
SELECT b.k, b.budget, CAST(count(*) FILTER (WHERE r.y = 1) AS BIGINT) AS true_positives,
       CAST(count(*) FILTER (WHERE r.y = 1) * 500 - (b.budget - count(*) FILTER (WHERE r.y = 1)) * 50 AS DOUBLE) AS net_benefit
FROM b JOIN r ON r.rk <= b.budget
GROUP BY b.k, b.budget
