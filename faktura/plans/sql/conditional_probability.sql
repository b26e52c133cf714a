-- Conditional probability, baseline, lift, difference and support per feature value and class.
WITH ct AS (SELECT * FROM ({{pattern_crosstab}})),
r AS (SELECT target FROM ({{pattern_rows}})),
pop AS (SELECT count(*) AS n FROM r),
base AS (SELECT target, count(*) / (SELECT n FROM pop) AS baseline FROM r GROUP BY target),
nv AS (SELECT feature FROM ct GROUP BY feature HAVING count(DISTINCT value) <= 30),
sup AS (SELECT feature, value, sum(count) AS support FROM ct GROUP BY feature, value)
SELECT ct.feature, ct.value, ct.target, ct.count / s.support AS probability, b.baseline,
       CASE WHEN b.baseline > 0 THEN (ct.count / s.support) / b.baseline END AS lift,
       ct.count / s.support - b.baseline AS delta, CAST(s.support AS BIGINT) AS support,
       CAST((SELECT n FROM pop) AS BIGINT) AS population
FROM ct JOIN nv ON nv.feature = ct.feature
JOIN sup s ON s.feature = ct.feature AND s.value = ct.value
JOIN base b ON b.target = ct.target
WHERE s.support >= 20 AND NOT (b.baseline = 0 AND ct.count = 0)
