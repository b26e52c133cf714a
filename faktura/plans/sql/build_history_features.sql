-- History and response-rate features of every batch line, fitted on all labelled lines.
WITH hist AS (
  SELECT lower(NULLIF(trim(CASE WHEN s.buk IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE s.buk END), '')) AS buk, lower(NULLIF(trim(CASE WHEN s.debitor IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE s.debitor END), '')) AS debitor, lower(NULLIF(trim(CASE WHEN s.ampel IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE s.ampel END), '')) AS ampel,
         COALESCE(lower(NULLIF(trim(CASE WHEN s.rueckmeldung_erhalten IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE s.rueckmeldung_erhalten END), '')) IN ('x', 'true', '1', 'ja', 'yes'), false) AS resp, l.label
  FROM invoice_sheets s JOIN ({{canonical_labels}}) l ON l.row_id = s.row_id
), cnt AS (
  SELECT buk, debitor, label, count(*) AS c FROM hist GROUP BY buk, debitor, label
), mode AS (
  SELECT buk, debitor, label FROM (
    SELECT *, row_number() OVER (PARTITION BY buk, debitor ORDER BY c DESC, label) AS rn FROM cnt) WHERE rn = 1
), grp AS (
  SELECT buk, debitor, count(DISTINCT label) AS div,
         sum(CASE WHEN label = 'Gutschriftsverfahren' THEN 1 ELSE 0 END) AS gut,
         count(*) AS n, sum(CAST(resp AS INTEGER)) AS r
  FROM hist GROUP BY buk, debitor
), lt AS (
  SELECT ampel, avg(CAST(resp AS INTEGER)) AS rate FROM hist WHERE ampel IS NOT NULL GROUP BY ampel
), overall AS (
  SELECT avg(CAST(resp AS INTEGER)) AS o FROM hist
), lines AS (
  SELECT row_id, lower(NULLIF(trim(CASE WHEN buk IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE buk END), '')) AS buk, lower(NULLIF(trim(CASE WHEN debitor IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE debitor END), '')) AS debitor, lower(NULLIF(trim(CASE WHEN ampel IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE ampel END), '')) AS ampel FROM invoice_batch
)
SELECT l.row_id,
  COALESCE(m.label, 'unknown') AS hist_most_frequent_action,
  CAST(COALESCE(g.div, 0) AS BIGINT) AS hist_action_diversity,
  CAST(COALESCE(g.gut, 0) AS BIGINT) AS hist_gutschrift_count,
  CASE WHEN COALESCE(g.n, 0) >= 3 AND NOT (l.buk IS NULL AND l.debitor IS NULL) THEN g.r / g.n ELSE (SELECT o FROM overall) END
    AS massnahme_success_rate_buk_debitor,
  CASE WHEN COALESCE(g.n, 0) >= 3 AND NOT (l.buk IS NULL AND l.debitor IS NULL) THEN g.r / g.n ELSE (SELECT o FROM overall) END
    AS overall_response_rate,
  COALESCE(t.rate, (SELECT o FROM overall)) AS massnahme_success_rate_ampel
FROM lines l
LEFT JOIN grp g ON l.buk IS NOT DISTINCT FROM g.buk AND l.debitor IS NOT DISTINCT FROM g.debitor
LEFT JOIN mode m ON l.buk IS NOT DISTINCT FROM m.buk AND l.debitor IS NOT DISTINCT FROM m.debitor
LEFT JOIN lt t ON l.ampel = t.ampel
