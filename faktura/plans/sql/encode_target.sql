-- Codes of the cleaned action texts in order of first appearance.
WITH t AS (
  SELECT row_id, lower(NULLIF(trim(CASE WHEN massnahme_2025 IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None')
                                        THEN NULL ELSE massnahme_2025 END), '')) AS label
  FROM invoice_sheets
), f AS (SELECT label, min(row_id) AS first_row_id, count(*) AS rows FROM t WHERE label IS NOT NULL GROUP BY label)
SELECT label, CAST(row_number() OVER (ORDER BY first_row_id) AS INTEGER) AS code, first_row_id,
       CAST(rows AS BIGINT) AS rows
FROM f
