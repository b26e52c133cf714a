-- Checked rows and violations of the declared row rules.
WITH p AS (SELECT * FROM ({{prepared_sheets}}))
SELECT 'betrag muss positiv sein' AS rule, CAST(count(betrag_parsed) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE betrag_parsed <= 0) AS BIGINT) AS violations,
       CASE WHEN count(betrag_parsed) > 0 THEN (count(*) FILTER (WHERE betrag_parsed <= 0)) / count(betrag_parsed) END AS violation_share
FROM p
UNION ALL
SELECT 'betrag im realistischen Bereich', count(betrag_parsed),
       count(*) FILTER (WHERE NOT (betrag_parsed >= 100 AND betrag_parsed <= 200000)),
       CASE WHEN count(betrag_parsed) > 0 THEN (count(*) FILTER (WHERE NOT (betrag_parsed >= 100 AND betrag_parsed <= 200000))) / count(betrag_parsed) END
FROM p
UNION ALL
SELECT 'Fälligkeitsdatum nach belegdatum', count(*) FILTER (WHERE faellig IS NOT NULL AND belegdatum IS NOT NULL),
       count(*) FILTER (WHERE faellig <= belegdatum),
       CASE WHEN count(*) FILTER (WHERE faellig IS NOT NULL AND belegdatum IS NOT NULL) > 0
            THEN (count(*) FILTER (WHERE faellig <= belegdatum)) / count(*) FILTER (WHERE faellig IS NOT NULL AND belegdatum IS NOT NULL) END
FROM p
