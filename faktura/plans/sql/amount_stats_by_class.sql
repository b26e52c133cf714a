-- Known amounts, mean and exact median of the amount per canonical action.
SELECT l.label, CAST(count(p.betrag_parsed) AS BIGINT) AS amounts, avg(p.betrag_parsed) AS mean_amount,
       CAST(quantile_cont(p.betrag_parsed, 0.5) AS DOUBLE) AS median_amount
FROM ({{canonical_labels}}) l JOIN ({{prepared_sheets}}) p ON l.row_id = p.row_id
GROUP BY l.label
