-- Lines per debtor and month beside the mean of the debtor's twelve months before.
WITH l AS (
  SELECT DISTINCT is_new, line, debitor, CAST(date_trunc('month', belegdatum) AS DATE) AS month, betrag_parsed
  FROM ({{cleaned_lines}}) WHERE debitor IS NOT NULL AND belegdatum IS NOT NULL
), m AS (
  SELECT debitor, month, count(*) AS lines, round(sum(betrag_parsed), 2) AS amount FROM l GROUP BY debitor, month
), u AS (
  SELECT m.*, CASE WHEN month - INTERVAL 12 MONTH >= (SELECT min(month) FROM m) THEN COALESCE((
    SELECT sum(p.lines) FROM m p WHERE p.debitor = m.debitor AND p.month < m.month AND p.month >= m.month - INTERVAL 12 MONTH), 0) / 12.0 END AS usual_lines
  FROM m
)
SELECT *, CASE WHEN usual_lines > 0 THEN lines / usual_lines END AS jump FROM u
