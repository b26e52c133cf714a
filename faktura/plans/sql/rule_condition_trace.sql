-- Each condition of the deciding rule per batch line, with the line's value and outcome.
WITH r AS (SELECT * FROM ({{apply_business_rules}})),
l AS (
  SELECT b.row_id, r.rule_name, b.ampel,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      CASE WHEN b.betrag IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE b.betrag END,
      '\s', '', 'g'), '\.(\d{3})(\D|$)', '\1\2', 'g'), '\.(\d{3})(\D|$)', '\1\2', 'g'), ',', '.', 'g') AS amount_text,
    replace(replace(trim(b.betrag), '.', ''), ',', '.') AS fallback_text
  FROM invoice_batch b JOIN r ON r.row_id = b.row_id
), v AS (
  SELECT row_id, rule_name, ampel,
    COALESCE(CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(amount_text AS DOUBLE) END,
             CASE WHEN regexp_full_match(fallback_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fallback_text AS DOUBLE) END) AS amount,
    CASE WHEN regexp_full_match(trim(ampel), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ampel) AS DOUBLE) END AS light_num,
    lower(trim(ampel)) AS light_text
  FROM l
)
SELECT row_id, rule_name, 1 AS cond_no, 'ampel' AS field, 'equals' AS operator,
       CASE rule_name WHEN 'gelbe_ampel_nachweise' THEN '2' WHEN 'rote_ampel_intensive_pruefung' THEN '3' ELSE '1' END AS target,
       ampel AS value,
       COALESCE(light_num = CASE rule_name WHEN 'gelbe_ampel_nachweise' THEN 2 WHEN 'rote_ampel_intensive_pruefung' THEN 3 ELSE 1 END, false)
         OR COALESCE(light_text = CASE rule_name WHEN 'gelbe_ampel_nachweise' THEN '2' WHEN 'rote_ampel_intensive_pruefung' THEN '3' ELSE '1' END, false) AS matched
FROM v WHERE rule_name IN ('niedrig_betrag_gruene_ampel', 'hoher_betrag_gruene_ampel', 'gelbe_ampel_nachweise', 'rote_ampel_intensive_pruefung')
UNION ALL
SELECT row_id, rule_name, 2, 'betrag_parsed',
       CASE rule_name WHEN 'niedrig_betrag_gruene_ampel' THEN 'less_than' ELSE 'greater_than_or_equal' END,
       '50000', CAST(amount AS VARCHAR),
       COALESCE(CASE rule_name WHEN 'niedrig_betrag_gruene_ampel' THEN amount < 50000 ELSE amount >= 50000 END, false)
FROM v WHERE rule_name IN ('niedrig_betrag_gruene_ampel', 'hoher_betrag_gruene_ampel')
