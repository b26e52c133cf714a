-- Accuracy, rule coverage and top-3 rate of rules plus model on history lines.
WITH h AS (SELECT s.*, e.actual, e.probs FROM ({{hybrid_scored_rows}}) s JOIN ({{action_eval_rows}}) e ON e.row_id = s.row_id),
items AS (SELECT row_id, actual, unnest(probs) AS p, unnest(range(len(probs))) AS idx FROM h),
ranked AS (SELECT i.row_id, i.actual, c.label, row_number() OVER (PARTITION BY i.row_id ORDER BY i.p DESC, i.idx) AS r
           FROM items i JOIN action_catalog c ON c.class_index = i.idx),
top3 AS (SELECT row_id, bool_or(label = actual AND r <= 3) AS hit FROM ranked GROUP BY row_id)
SELECT CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE h.final_prediction = h.actual)) / count(*) END AS accuracy,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE h.rule_source IS NOT NULL)) / count(*) END AS coverage,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE t.hit)) / count(*) END AS top3_rate
FROM h JOIN top3 t ON t.row_id = h.row_id
