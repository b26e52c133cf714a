-- Agreement per predicted label text.
SELECT predicted_label, CAST(count(*) AS BIGINT) AS feedbacks, CAST(sum(is_correct) AS BIGINT) AS correct,
       sum(is_correct) / count(*) AS accuracy, round_even(100.0 * sum(is_correct) / count(*), 1) AS accuracy_pct
FROM ({{clean_ledger}})
WHERE predicted_label IS NOT NULL
GROUP BY predicted_label
