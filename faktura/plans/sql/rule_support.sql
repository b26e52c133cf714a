-- Historical correctness per rule source on labelled history lines.
WITH h AS (SELECT s.*, e.actual FROM ({{hybrid_scored_rows}}) s JOIN ({{action_eval_rows}}) e ON e.row_id = s.row_id)
SELECT rule_source, CAST(count(*) AS BIGINT) AS rows,
       avg(CASE WHEN final_prediction = actual THEN 1.0 ELSE 0.0 END) AS support
FROM h WHERE rule_source IS NOT NULL GROUP BY rule_source
