-- Lines per raw buk, debitor and canonical action.
SELECT buk, debitor, label, CAST(count(*) AS BIGINT) AS lines
FROM ({{canonical_labels}})
GROUP BY buk, debitor, label
