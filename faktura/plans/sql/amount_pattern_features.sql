-- Roundness, zero check, quartile bucket and upper-extreme flag of the amount.
WITH r AS (SELECT * FROM ({{pattern_rows}})),
q AS (SELECT CAST(min(betrag_parsed) AS DOUBLE) - 1 AS e0, CAST(quantile_cont(betrag_parsed, 0.25) AS DOUBLE) AS e1,
             CAST(quantile_cont(betrag_parsed, 0.5) AS DOUBLE) AS e2, CAST(quantile_cont(betrag_parsed, 0.75) AS DOUBLE) AS e3,
             CAST(max(betrag_parsed) AS DOUBLE) + 1 AS e4, CAST(quantile_cont(betrag_parsed, 0.98) AS DOUBLE) AS q98 FROM r)
SELECT r.row_id,
  CASE WHEN abs(betrag_parsed - round_even(betrag_parsed, 0)) <= 0.1 + 1e-5 * abs(round_even(betrag_parsed, 0)) THEN 'ja' ELSE 'nein' END AS round_0,
  CASE WHEN abs(betrag_parsed - round_even(betrag_parsed, 2)) <= 0.001 + 1e-5 * abs(round_even(betrag_parsed, 2)) THEN 'ja' ELSE 'nein' END AS round_2,
  CASE WHEN abs(betrag_parsed) < 1e-9 THEN 'gleich 0' ELSE 'ungleich 0' END AS zero_check,
  CASE WHEN q.e0 = q.e1 OR q.e1 = q.e2 OR q.e2 = q.e3 OR q.e3 = q.e4 OR q.e0 = q.e2 OR q.e0 = q.e3 OR q.e0 = q.e4
            OR q.e1 = q.e3 OR q.e1 = q.e4 OR q.e2 = q.e4 THEN NULL
       WHEN betrag_parsed IS NULL THEN 'unbekannt' WHEN betrag_parsed <= q.e1 THEN '<= P25'
       WHEN betrag_parsed <= q.e2 THEN '<= P50' WHEN betrag_parsed <= q.e3 THEN '<= P75' ELSE '> P75' END AS quantile_bucket,
  CASE WHEN betrag_parsed >= q.q98 THEN 'ja' ELSE 'nein' END AS extreme_high
FROM r, q
