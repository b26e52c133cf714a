-- Lines per distinct raw action text and its canonical action.
SELECT raw_label, any_value(label) AS canonical_label, CAST(count(*) AS BIGINT) AS lines
FROM ({{canonical_labels}})
GROUP BY raw_label
