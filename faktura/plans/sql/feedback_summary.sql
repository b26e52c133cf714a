-- Overall reviewer agreement.
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE is_correct = 1) AS BIGINT) AS correct,
       CAST(count(*) - count(*) FILTER (WHERE is_correct = 1) AS BIGINT) AS incorrect,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE is_correct = 1)) / count(*) ELSE 0.0 END AS correct_share,
       CASE WHEN count(*) > 0 THEN (count(*) - count(*) FILTER (WHERE is_correct = 1)) / count(*) ELSE 0.0 END AS incorrect_share
FROM ({{clean_ledger}})
