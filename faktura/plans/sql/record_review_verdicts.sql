-- Ledger rows made from the latest verdict per batch line.
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY submitted_at DESC, verdict_id DESC) AS rn
                 FROM review_verdicts) WHERE rn = 1
), j AS (
  SELECT v.*, b.rechnungsnummer, COALESCE(f.final_prediction, 'Unbekannt') AS predicted, f.final_confidence
  FROM v JOIN invoice_batch b ON b.row_id = v.row_id
  LEFT JOIN ({{score_invoice_batch}}) f ON f.row_id = v.row_id
), a AS (
  SELECT *, CASE WHEN actual_label IS NULL OR actual_label = '' THEN predicted ELSE actual_label END AS actual FROM j
)
SELECT verdict_id AS id, row_id AS beleg_index, rechnungsnummer AS beleg_id, submitted_at AS "timestamp",
       reviewer AS "user", COALESCE(final_confidence, 0.0) * 100 AS score,
       (SELECT CAST(class_index AS BIGINT) FROM action_catalog c WHERE c.label = a.predicted) AS prediction,
       verdict AS feedback, COALESCE(comment, '') AS comment, actual AS actual_label, predicted AS predicted_label,
       CASE WHEN actual = predicted THEN 1 ELSE 0 END AS is_correct
FROM a
