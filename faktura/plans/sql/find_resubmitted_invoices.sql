-- Each new line against every other line of the same debtor.
WITH l AS MATERIALIZED ({{cleaned_lines}}), pairs AS (
  SELECT a.row_id, b.row_id AS other, b.is_new AND a.line = b.line AS copy,
         COALESCE(a.debitor = b.debitor AND a.number = b.number, false) AS number,
         COALESCE(a.debitor = b.debitor AND a.betrag_parsed = b.betrag_parsed, false) AS amount
  FROM l a JOIN l b ON a.is_new AND a.row_id <> b.row_id AND a.debitor IS NOT DISTINCT FROM b.debitor
)
SELECT row_id, count(*) FILTER (copy) AS copies, count(*) FILTER (number AND NOT copy) AS same_number,
       count(*) FILTER (amount AND NOT number AND NOT copy) AS same_amount, min(other) AS first_row_id
FROM pairs WHERE copy OR number OR amount GROUP BY row_id
