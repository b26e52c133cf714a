-- Lines and share per canonical action.
SELECT label, CAST(count(*) AS BIGINT) AS lines, count(*) / (SELECT count(*) FROM invoice_sheets) AS share
FROM ({{canonical_labels}})
GROUP BY label
