-- Precision and recall per distinct threshold plus the closing point.
WITH h AS (SELECT * FROM ({{risk_histogram}})), t AS (SELECT sum(pos) AS p FROM h)
SELECT score AS threshold, cum_pos / (cum_pos + cum_neg) AS precision,
       CASE WHEN t.p > 0 THEN cum_pos / t.p ELSE 0.0 END AS recall
FROM h, t
UNION ALL
SELECT CAST(NULL AS DOUBLE), CAST(1.0 AS DOUBLE), CAST(0.0 AS DOUBLE)
