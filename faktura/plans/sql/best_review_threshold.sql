-- Net benefit of reviewing every line from each score upwards (review 50, miss 500).
WITH e AS (SELECT * FROM ({{risk_eval_rows}}) WHERE NOT isnan(score)),
t AS (SELECT DISTINCT score AS threshold FROM e),
s AS (SELECT threshold, count(*) AS reviewed, count(*) FILTER (WHERE y = 1) AS true_positives FROM t JOIN e ON e.score >= t.threshold GROUP BY threshold),
b AS (SELECT *, CAST(true_positives * 500 - (reviewed - true_positives) * 50 AS DOUBLE) AS net_benefit FROM s)
SELECT *, row_number() OVER (ORDER BY net_benefit DESC, threshold DESC) = 1 AS best FROM b
