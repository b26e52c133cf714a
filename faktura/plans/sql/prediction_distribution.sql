-- Scored batch lines per final action, most frequent first.
WITH c AS (SELECT final_prediction, count(*) AS lines FROM ({{score_invoice_batch}})
           WHERE final_prediction IS NOT NULL GROUP BY final_prediction)
SELECT final_prediction, CAST(lines AS BIGINT) AS lines,
       CAST(row_number() OVER (ORDER BY lines DESC, final_prediction) AS INTEGER) AS rank
FROM c
