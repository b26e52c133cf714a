-- Net benefit of reviewing the least confident 20 percent versus all history lines.
WITH h AS (SELECT s.row_id, s.review_score AS score,
                  CASE WHEN s.final_prediction IS NOT NULL AND s.final_prediction = e.actual THEN 0 ELSE 1 END AS y
           FROM ({{hybrid_scored_rows}}) s JOIN ({{action_eval_rows}}) e ON e.row_id = s.row_id),
r AS (SELECT *, row_number() OVER (ORDER BY score DESC, row_id DESC) AS rk FROM h),
n AS (SELECT count(*) AS n FROM h),
b AS (
  SELECT greatest(1, CAST(ceil(n * 0.2) AS BIGINT)) AS b20, greatest(1, CAST(ceil(n * 1.0) AS BIGINT)) AS b100 FROM n
),
t AS (SELECT (SELECT sum(y) FROM r WHERE rk <= b.b20) AS tp20, (SELECT sum(y) FROM r WHERE rk <= b.b100) AS tp100,
             b.b20, b.b100 FROM b)
SELECT CAST(tp20 * 250 - (b20 - tp20) * 50 AS DOUBLE) AS net_benefit_top_share,
       CAST(tp100 * 250 - (b100 - tp100) * 50 AS DOUBLE) AS net_benefit_full_review,
       CAST((tp20 * 250 - (b20 - tp20) * 50) - (tp100 * 250 - (b100 - tp100) * 50) AS DOUBLE) AS delta_vs_full_review
FROM t
