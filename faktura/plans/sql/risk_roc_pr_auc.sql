-- ROC area with ties as one half, and step-wise average precision.
WITH h AS (SELECT * FROM ({{risk_histogram}})),
t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM h)
SELECT CASE WHEN t.p > 0 AND t.n > 0 THEN sum(h.pos * (t.n - h.cum_neg + 0.5 * h.neg)) / (t.p * t.n) END AS roc_auc,
       CASE WHEN t.p > 0 THEN sum(h.pos * h.cum_pos / (h.cum_pos + h.cum_neg)) / t.p END AS average_precision
FROM h, t
GROUP BY t.p, t.n
