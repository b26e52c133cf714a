-- The least confident 20 percent of scored batch lines, ranked for review.
WITH r AS (SELECT row_id, review_score, final_prediction,
                  row_number() OVER (ORDER BY review_score DESC, row_id DESC) AS queue_position
           FROM ({{score_invoice_batch}}))
SELECT CAST(queue_position AS BIGINT) AS queue_position, row_id, review_score, final_prediction
FROM r
WHERE queue_position <= greatest(1, CAST(ceil((SELECT count(*) FROM invoice_batch) * 0.2) AS BIGINT))
