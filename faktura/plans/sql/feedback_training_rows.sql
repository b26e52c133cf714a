-- Ledger verdicts joined to their scored batch lines, with the corrected canonical label.
WITH l AS (SELECT * FROM ({{clean_ledger}}) WHERE beleg_index IS NOT NULL),
j AS (
  SELECT l.id, f.row_id, f.final_prediction,
         CASE WHEN l.actual_label IS NULL OR trim(l.actual_label) = '' THEN l.predicted_label ELSE l.actual_label END AS raw
  FROM l JOIN ({{score_invoice_batch}}) f ON f.row_id = l.beleg_index
), c AS (
  SELECT j.*, COALESCE(a.label, 'Unbekannt') AS label
  FROM j LEFT JOIN action_catalog a
    ON regexp_replace(lower(strip_accents(a.label)), '[^a-z0-9]', '', 'g')
     = regexp_replace(lower(strip_accents(COALESCE(j.raw, ''))), '[^a-z0-9]', '', 'g')
)
SELECT id, row_id, label, final_prediction, COALESCE(label = final_prediction, false) AS agrees FROM c
