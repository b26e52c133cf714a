-- The 300 most frequent values keep their name; categories below 1 percent are pooled.
WITH v AS (UNPIVOT (SELECT land, buk, rechnungsnummer, debitor FROM ({{apply_declared_schema}})) ON land, buk, rechnungsnummer, debitor INTO NAME feature VALUE value),
c AS (SELECT feature, value, count(*) AS lines FROM v GROUP BY ALL),
f AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY feature ORDER BY lines DESC, value) <= 300 THEN value ELSE 'other' END AS first FROM c)
SELECT feature, value, lines, CASE WHEN sum(lines) OVER (PARTITION BY feature, first) < 0.01 * sum(lines) OVER (PARTITION BY feature) THEN 'infrequent' ELSE first END AS category
FROM f
