-- Balanced weight per known canonical action.
WITH known AS (SELECT label FROM ({{canonical_labels}}) WHERE label <> 'Unbekannt'),
counts AS (SELECT label, count(*) AS rows FROM known GROUP BY label)
SELECT label, CAST(rows AS BIGINT) AS rows,
       (SELECT count(*) FROM known) / ((SELECT count(*) FROM counts) * rows) AS weight
FROM counts
