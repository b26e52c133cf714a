-- Labelled history, and the latest usable verdict per batch line.
WITH ledger AS (
  SELECT id, beleg_index, "timestamp", actual_label, predicted_label FROM ({{clean_ledger}})
  UNION ALL
  SELECT id, beleg_index, "timestamp", actual_label, predicted_label FROM ({{record_review_verdicts}})
  WHERE id NOT IN (SELECT id FROM review_ledger)
), v AS (
  SELECT l.id, l.beleg_index AS row_id, l."timestamp" AS reviewed, a.label
  FROM ledger l JOIN action_catalog a
    ON regexp_replace(lower(strip_accents(a.label)), '[^a-z0-9]', '', 'g')
     = regexp_replace(lower(strip_accents(CASE WHEN COALESCE(trim(l.actual_label), '') = '' THEN l.predicted_label ELSE l.actual_label END)), '[^a-z0-9]', '', 'g')
  WHERE l.beleg_index IN (SELECT row_id FROM invoice_batch)
)
SELECT 'history' AS source, row_id, label, 0 AS verdicts, false AS contested FROM ({{canonical_labels}}) WHERE label <> 'Unbekannt'
UNION ALL
SELECT 'feedback', row_id, first(label ORDER BY reviewed DESC NULLS LAST, id DESC), count(*), count(DISTINCT label) > 1 FROM v GROUP BY row_id
