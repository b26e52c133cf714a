-- Ledger with one row per id (copies are identical) and ISO review times typed.
SELECT id, beleg_index, beleg_id,
       CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
            THEN TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) END AS "timestamp",
       "user", score, prediction, feedback, comment, actual_label, predicted_label,
       CAST(is_correct AS INTEGER) AS is_correct
FROM (SELECT DISTINCT * FROM review_ledger)
