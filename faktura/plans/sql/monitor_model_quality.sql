-- Quality of each model version per month of scoring, on labelled lines.
WITH l AS (SELECT s.row_id, c.label, CASE WHEN COALESCE(TRY_CAST(trim(s.ampel) AS DOUBLE), 0) >= 2 THEN 1 ELSE 0 END AS y
           FROM invoice_sheets s JOIN ({{canonical_labels}}) c ON c.row_id = s.row_id),
a AS (SELECT list(label ORDER BY class_index) AS labels FROM action_catalog),
e AS (SELECT CAST(date_trunc('month', m.scored_at) AS DATE) AS month, m.model_version, m.row_id, m.score_id, m.risk_score, m.class_probabilities AS p, l.label, l.y,
             a.labels[list_position(m.class_probabilities, list_max(m.class_probabilities))] AS predicted
      FROM model_scores m JOIN l ON l.row_id = m.row_id, a),
r AS (SELECT *, row_number() OVER (PARTITION BY month, model_version ORDER BY risk_score DESC, row_id DESC, score_id DESC) AS place,
             count(*) OVER (PARTITION BY month, model_version) AS n FROM e WHERE risk_score IS NOT NULL),
t AS (SELECT month, model_version, avg(y) AS base, avg(y) FILTER (WHERE place <= greatest(1, ceil(n * 0.1))) AS top FROM r GROUP BY ALL),
q AS (SELECT month, model_version, count(*) AS scorings, count(*) FILTER (WHERE p IS NULL OR risk_score IS NULL) AS failed,
             avg(CAST(label = predicted AS INTEGER)) FILTER (WHERE p IS NOT NULL AND label <> 'Unbekannt') AS action_accuracy, count(risk_score) AS n,
             count(*) FILTER (WHERE risk_score >= 0.5) AS alarms, count(*) FILTER (WHERE risk_score >= 0.5 AND y = 1) AS caught,
             count(*) FILTER (WHERE risk_score IS NOT NULL AND y = 1) AS risky FROM e GROUP BY ALL)
SELECT q.month, q.model_version, scorings, failed, action_accuracy, CASE WHEN n > 0 THEN COALESCE(caught / NULLIF(alarms, 0), 0) END AS precision,
       CASE WHEN n > 0 THEN COALESCE(caught / NULLIF(risky, 0), 0) END AS recall, top / NULLIF(base, 0) AS lift_at_10
FROM q LEFT JOIN t ON t.month = q.month AND t.model_version = q.model_version
