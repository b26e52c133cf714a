-- Debtor histories with fewer than 3 lines per company code, and new lines without a rate of their own.
WITH h AS (SELECT lower(NULLIF(trim(CASE WHEN buk IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE buk END), '')) AS buk, lower(NULLIF(trim(CASE WHEN debitor IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE debitor END), '')) AS debitor, count(*) AS n FROM invoice_sheets GROUP BY ALL),
b AS (SELECT lower(NULLIF(trim(CASE WHEN buk IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE buk END), '')) AS buk, lower(NULLIF(trim(CASE WHEN debitor IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE debitor END), '')) AS debitor FROM invoice_batch),
g AS (SELECT buk, count(*) AS groups, count(*) FILTER (WHERE n < 3) AS thin_groups FROM h GROUP BY buk),
l AS (SELECT b.buk, count(*) AS batch_lines, count(*) FILTER (WHERE h.n IS NULL OR h.n < 3 OR (b.buk IS NULL AND b.debitor IS NULL)) AS neutral_batch_lines
      FROM b LEFT JOIN h ON b.buk IS NOT DISTINCT FROM h.buk AND b.debitor IS NOT DISTINCT FROM h.debitor GROUP BY b.buk),
k AS (SELECT buk FROM g UNION SELECT buk FROM l)
SELECT k.buk, COALESCE(groups, 0) AS groups, COALESCE(thin_groups, 0) AS thin_groups, COALESCE(batch_lines, 0) AS batch_lines,
       COALESCE(neutral_batch_lines, 0) AS neutral_batch_lines
FROM k LEFT JOIN g ON k.buk IS NOT DISTINCT FROM g.buk LEFT JOIN l ON k.buk IS NOT DISTINCT FROM l.buk
