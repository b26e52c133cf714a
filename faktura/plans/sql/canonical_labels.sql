-- Canonical action per sheet line (catalog label with the same folded key).
SELECT s.row_id, s.buk, s.debitor, s.massnahme_2025 AS raw_label, COALESCE(c.label, 'Unbekannt') AS label
FROM invoice_sheets s
LEFT JOIN action_catalog c
  ON regexp_replace(lower(strip_accents(c.label)), '[^a-z0-9]', '', 'g')
   = regexp_replace(lower(strip_accents(COALESCE(s.massnahme_2025, ''))), '[^a-z0-9]', '', 'g')
