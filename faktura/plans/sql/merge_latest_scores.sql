-- Latest successful scoring per line.
SELECT row_id, score_id, model_version, scored_at, class_probabilities, risk_score FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM model_scores WHERE class_probabilities IS NOT NULL)
WHERE rn = 1
