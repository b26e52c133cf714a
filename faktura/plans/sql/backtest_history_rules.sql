-- Every rule on every line, from the other lines with its keys.
WITH l AS (
  SELECT s.row_id, s.land, s.buk, s.belegart, s.debitor, c.label
  FROM invoice_sheets s JOIN ({{canonical_labels}}) c ON c.row_id = s.row_id WHERE c.label <> 'Unbekannt'
), sets AS (
  SELECT range AS bits FROM range(1, 16)
), k AS (
  SELECT row_id, label, array_to_string(list_filter([CASE WHEN bits & 1 > 0 THEN 'land' END, CASE WHEN bits & 2 > 0 THEN 'buk' END,
           CASE WHEN bits & 4 > 0 THEN 'belegart' END, CASE WHEN bits & 8 > 0 THEN 'debitor' END], lambda x: x IS NOT NULL), ',') AS lookup_key,
         CASE WHEN bits & 1 > 0 THEN land END AS a, CASE WHEN bits & 2 > 0 THEN buk END AS b,
         CASE WHEN bits & 4 > 0 THEN belegart END AS c, CASE WHEN bits & 8 > 0 THEN debitor END AS d
  FROM l, sets
  WHERE (bits & 1 = 0 OR land IS NOT NULL) AND (bits & 2 = 0 OR buk IS NOT NULL)
    AND (bits & 4 = 0 OR belegart IS NOT NULL) AND (bits & 8 = 0 OR debitor IS NOT NULL)
), seen AS (
  SELECT lookup_key, a, b, c, d, label AS action, count(*) AS n FROM k GROUP BY ALL
), judged AS (
  SELECT k.row_id, k.lookup_key, s.action, k.label = s.action AS hit, s.n - CAST(k.label = s.action AS INTEGER) AS others
  FROM k JOIN seen s ON k.lookup_key = s.lookup_key AND k.a IS NOT DISTINCT FROM s.a AND k.b IS NOT DISTINCT FROM s.b
    AND k.c IS NOT DISTINCT FROM s.c AND k.d IS NOT DISTINCT FROM s.d
)
SELECT lookup_key, action, m AS min_occurrences, count(*) AS decided, count(*) FILTER (hit) AS correct, count(*) FILTER (hit) / count(*) AS precision
FROM judged, (VALUES (2), (5)) t(m) WHERE others >= m GROUP BY lookup_key, action, m
