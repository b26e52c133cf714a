-- The 50 most confident scored batch lines.
WITH r AS (SELECT *, row_number() OVER (ORDER BY final_confidence DESC NULLS LAST, row_id) AS position
           FROM ({{score_invoice_batch}}))
SELECT CAST(position AS INTEGER) AS position, row_id, final_prediction, final_confidence, ml_prediction,
       ml_confidence, rule_source, rule_prediction
FROM r WHERE position <= 50
