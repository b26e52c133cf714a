-- The three most probable model actions other than the final one, per scored line.
WITH s AS (
  SELECT row_id, class_probabilities AS probs,
         row_number() OVER (PARTITION BY row_id ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM model_scores WHERE class_probabilities IS NOT NULL
), items AS (
  SELECT f.row_id, f.final_prediction, unnest(s.probs) AS p, unnest(range(len(s.probs))) AS idx
  FROM ({{score_invoice_batch}}) f JOIN s ON s.row_id = f.row_id AND s.rn = 1
), named AS (
  SELECT i.row_id, i.p, i.idx, c.label FROM items i JOIN action_catalog c ON c.class_index = i.idx
  WHERE i.final_prediction IS NULL OR c.label <> i.final_prediction
), ranked AS (
  SELECT row_id, label, p, row_number() OVER (PARTITION BY row_id ORDER BY p DESC, idx) AS rank FROM named
)
SELECT row_id, CAST(rank AS INTEGER) AS rank, label, p AS probability FROM ranked WHERE rank <= 3
