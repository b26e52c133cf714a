-- Labelled lines with their latest class probabilities and the model's best label.
WITH s AS (
  SELECT row_id, class_probabilities,
         row_number() OVER (PARTITION BY row_id ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM model_scores WHERE class_probabilities IS NOT NULL
)
SELECT l.row_id, l.label AS actual, s.class_probabilities AS probs,
       (SELECT label FROM action_catalog
        WHERE class_index = list_position(s.class_probabilities, list_max(s.class_probabilities)) - 1) AS predicted
FROM ({{canonical_labels}}) l JOIN s ON s.row_id = l.row_id AND s.rn = 1
WHERE l.label <> 'Unbekannt'
