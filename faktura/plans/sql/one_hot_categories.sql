-- One-hot positions of land, buk and debitor for batch lines, categories learned from the labelled sheet.
WITH fit AS (SELECT 'land' AS feature, lower(NULLIF(trim(CASE WHEN land IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE land END), '')) AS category FROM invoice_sheets UNION ALL SELECT 'buk' AS feature, lower(NULLIF(trim(CASE WHEN buk IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE buk END), '')) AS category FROM invoice_sheets UNION ALL SELECT 'debitor' AS feature, lower(NULLIF(trim(CASE WHEN debitor IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE debitor END), '')) AS category FROM invoice_sheets),
cats AS (
  SELECT feature, category, CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS INTEGER) AS position
  FROM (SELECT DISTINCT feature, category FROM fit WHERE category IS NOT NULL)
),
modes AS (
  SELECT feature, category AS mode FROM (
    SELECT feature, category, row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) AS rn
    FROM fit WHERE category IS NOT NULL GROUP BY feature, category) WHERE rn = 1
),
new AS (SELECT row_id, 'land' AS feature, lower(NULLIF(trim(CASE WHEN land IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE land END), '')) AS category FROM invoice_batch UNION ALL SELECT row_id, 'buk' AS feature, lower(NULLIF(trim(CASE WHEN buk IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE buk END), '')) AS category FROM invoice_batch UNION ALL SELECT row_id, 'debitor' AS feature, lower(NULLIF(trim(CASE WHEN debitor IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE debitor END), '')) AS category FROM invoice_batch)
SELECT n.row_id, n.feature, c.category, c.position
FROM new n JOIN modes m ON m.feature = n.feature
JOIN cats c ON c.feature = n.feature AND c.category = COALESCE(n.category, m.mode)
