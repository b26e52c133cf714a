-- Each labelled line against the outcomes known before it was issued.
WITH l AS MATERIALIZED (
  SELECT s.row_id, s.buk, s.debitor, s.belegdatum AS asked, greatest(s.belegdatum, s.datum) AS known, c.label,
         COALESCE(s.rueckmeldung_erhalten IN ('x', 'true', '1', 'ja', 'yes'), false) AS responded
  FROM ({{cleaned_lines}}) s JOIN ({{canonical_labels}}) c ON c.row_id = s.row_id WHERE NOT s.is_new
), past AS (
  SELECT a.row_id, b.label, count(*) AS n, sum(CAST(b.responded AS INTEGER)) AS r
  FROM l a JOIN l b ON a.buk IS NOT DISTINCT FROM b.buk AND a.debitor IS NOT DISTINCT FROM b.debitor AND b.known < a.asked
  GROUP BY a.row_id, b.label
), own AS (
  SELECT row_id, sum(n) AS n, sum(r) AS r, count(*) AS labels, COALESCE(sum(n) FILTER (label = 'Gutschriftsverfahren'), 0) AS credits,
         first(label ORDER BY n DESC, label) AS mode
  FROM past GROUP BY row_id
), days AS (
  SELECT d.asked, avg(CAST(b.responded AS INTEGER)) AS rate FROM (SELECT DISTINCT asked FROM l) d JOIN l b ON b.known < d.asked GROUP BY d.asked
)
SELECT l.row_id, CAST(COALESCE(o.n, 0) AS BIGINT) AS hist_rows, COALESCE(o.mode, 'unknown') AS hist_most_frequent_action,
       COALESCE(o.labels, 0) AS hist_action_diversity, CAST(COALESCE(o.credits, 0) AS BIGINT) AS hist_gutschrift_count,
       CASE WHEN o.n >= 3 AND NOT (l.buk IS NULL AND l.debitor IS NULL) THEN o.r / o.n ELSE COALESCE(d.rate, 0.5) END AS response_rate
FROM l LEFT JOIN own o ON o.row_id = l.row_id LEFT JOIN days d ON d.asked = l.asked
