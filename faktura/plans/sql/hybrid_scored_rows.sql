-- History lines with known action and model probabilities, scored exactly like batch lines.
WITH ruled AS (SELECT * FROM (WITH amounts AS (
  SELECT row_id, ampel, buk, debitor, betrag,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           CASE WHEN betrag IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE betrag END,
           '\s', '', 'g'),
           '\.(\d{3})(\D|$)', '\1\2', 'g'), '\.(\d{3})(\D|$)', '\1\2', 'g'), ',', '.', 'g') AS amount_text,
         replace(replace(trim(betrag), '.', ''), ',', '.') AS fallback_text
  FROM (SELECT s.* FROM invoice_sheets s WHERE s.row_id IN (SELECT row_id FROM ({{action_eval_rows}})))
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
LEFT JOIN credit_keys c ON l.buk = c.buk AND l.debitor = c.debitor)),
scores AS (
  SELECT row_id, class_probabilities AS probs,
         row_number() OVER (PARTITION BY row_id ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM model_scores WHERE class_probabilities IS NOT NULL
),
allowed AS (
  SELECT 'gelbe_ampel_nachweise' AS rule_name, list(class_index ORDER BY class_index) AS idx FROM action_catalog
  WHERE label IN ('Beibringung Liefer-/Leistungsnachweis (vorgelagert)', 'Beibringung Liefer-/Leistungsnachweis (nachgelagert)',
                  'Beibringung Auftrag/Bestellung/Vertrag (vorgelagert)', 'Beibringung Auftrag/Bestellung/Vertrag (nachgelagert)',
                  'telefonische Rechnungsbestätigung (vorgelagert)', 'telefonische Rechnungsbestätigung (nachgelagert)')
  UNION ALL
  SELECT 'rote_ampel_intensive_pruefung', list(class_index ORDER BY class_index) FROM action_catalog
  WHERE label IN ('telefonische Lieferbestätigung (vorgelagert)', 'telefonische Lieferbestätigung (nachgelagert)',
                  'schriftliche Saldenbestätigung (vorgelagert)', 'schriftliche Saldenbestätigung (nachgelagert)',
                  'telefonische Saldenbestätigung (nachgelagert)', 'schriftliche Rechnungsbestätigung beim DEB (vorgelagert)',
                  'schriftliche Rechnungsbestätigung beim DEB (nachgelagert)', 'nur zur Belegerfassung')
),
base AS (
  SELECT r.row_id, r.rule_name, r.rule_label, r.rule_confidence, b.ampel, s.probs, a.idx AS allowed,
         list_transform(s.probs, lambda p, i: CASE WHEN list_contains(a.idx, i - 1) THEN p ELSE -1.0 END) AS masked
  FROM ruled r
  JOIN (SELECT s.* FROM invoice_sheets s WHERE s.row_id IN (SELECT row_id FROM ({{action_eval_rows}}))) b ON b.row_id = r.row_id
  LEFT JOIN scores s ON s.row_id = r.row_id AND s.rn = 1
  LEFT JOIN allowed a ON a.rule_name = r.rule_name
),
choice AS (
  SELECT *,
    list_position(probs, list_max(probs)) - 1 AS ml_idx,
    list_max(probs) AS ml_conf,
    list_sum(list_transform(masked, lambda p: greatest(p, 0.0))) AS total,
    list_max(masked) AS best,
    list_position(masked, list_max(masked)) - 1 AS best_idx
  FROM base
),
scored AS (
  SELECT c.row_id,
    (SELECT label FROM action_catalog WHERE class_index = c.ml_idx) AS ml_prediction,
    c.ml_conf AS ml_confidence,
    CASE WHEN c.rule_label IS NOT NULL THEN c.rule_name
         WHEN c.allowed IS NOT NULL THEN 'ml_restricted_' || c.ampel END AS rule_source,
    CASE WHEN c.rule_label IS NOT NULL THEN c.rule_label
         WHEN c.allowed IS NOT NULL AND c.probs IS NOT NULL THEN
           (SELECT label FROM action_catalog
            WHERE class_index = CASE WHEN c.total > 0 THEN c.best_idx ELSE list_min(c.allowed) END) END AS rule_prediction,
    CASE WHEN c.rule_label IS NOT NULL THEN c.rule_confidence
         WHEN c.allowed IS NOT NULL AND c.probs IS NOT NULL THEN
           CASE WHEN c.total > 0 THEN c.best / c.total ELSE 1.0 / len(c.allowed) END END AS rule_confidence
  FROM choice c
)
SELECT row_id, ml_prediction, ml_confidence, rule_source, rule_prediction, rule_confidence,
  CASE WHEN rule_source IS NOT NULL THEN rule_prediction ELSE ml_prediction END AS final_prediction,
  CASE WHEN rule_source IS NOT NULL THEN rule_confidence ELSE ml_confidence END AS final_confidence,
  1.0 - least(greatest(COALESCE(CASE WHEN rule_source IS NOT NULL THEN rule_confidence ELSE ml_confidence END, 1.0), 0.0), 1.0)
    AS review_score
FROM scored
