-- First matching business rule per batch line (DuckDB form of the cascade).
WITH amounts AS (
  SELECT row_id, ampel, buk, debitor, betrag,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           CASE WHEN betrag IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE betrag END,
           '\s', '', 'g'),
           '\.(\d{3})(\D|$)', '\1\2', 'g'), '\.(\d{3})(\D|$)', '\1\2', 'g'), ',', '.', 'g') AS amount_text,
         replace(replace(trim(betrag), '.', ''), ',', '.') AS fallback_text
  FROM invoice_batch
), lines AS (
  SELECT row_id, buk, debitor,
         COALESCE(
           CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(amount_text AS DOUBLE) END,
           CASE WHEN regexp_full_match(fallback_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fallback_text AS DOUBLE) END
         ) AS amount,
         CASE WHEN regexp_full_match(trim(ampel), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ampel) AS DOUBLE) END AS light_num,
         lower(trim(ampel)) AS light_text
  FROM amounts
), credit_keys AS (
  SELECT buk, debitor
  FROM invoice_sheets
  WHERE buk IS NOT NULL AND debitor IS NOT NULL
    AND regexp_replace(lower(strip_accents(COALESCE(massnahme_2025, ''))), '[^a-z0-9]', '', 'g') = 'gutschriftsverfahren'
  GROUP BY buk, debitor
  HAVING count(*) >= 2
)
SELECT l.row_id,
  CASE
    WHEN (l.light_num = 1 OR l.light_text = '1') AND l.amount < 50000 THEN 'niedrig_betrag_gruene_ampel'
    WHEN (l.light_num = 1 OR l.light_text = '1') AND l.amount >= 50000 THEN 'hoher_betrag_gruene_ampel'
    WHEN c.buk IS NOT NULL THEN 'historische_gutschrift_muster'
    WHEN (l.light_num = 2 OR l.light_text = '2') THEN 'gelbe_ampel_nachweise'
    WHEN (l.light_num = 3 OR l.light_text = '3') THEN 'rote_ampel_intensive_pruefung'
    ELSE 'ml_fallback'
  END AS rule_name,
  CASE
    WHEN (l.light_num = 1 OR l.light_text = '1') AND l.amount < 50000 THEN 'Rechnungsprüfung'
    WHEN (l.light_num = 1 OR l.light_text = '1') AND l.amount >= 50000 THEN 'Freigabe gemäß Kompetenzkatalog'
    WHEN c.buk IS NOT NULL THEN 'Gutschriftsverfahren'
  END AS rule_label,
  CASE
    WHEN (l.light_num = 1 OR l.light_text = '1') AND l.amount IS NOT NULL THEN CAST(1.0 AS DOUBLE)
    WHEN c.buk IS NOT NULL THEN CAST(0.9 AS DOUBLE)
  END AS rule_confidence
FROM lines l
LEFT JOIN credit_keys c ON l.buk = c.buk AND l.debitor = c.debitor
