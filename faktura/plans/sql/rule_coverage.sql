-- Scored batch lines and share per rule source (null: plain model).
SELECT rule_source, CAST(count(*) AS BIGINT) AS lines, count(*) / (SELECT count(*) FROM invoice_batch) AS share
FROM ({{score_invoice_batch}})
GROUP BY rule_source
