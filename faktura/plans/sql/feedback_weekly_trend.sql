-- Agreement and feedback count per Monday-started week.
SELECT CAST(date_trunc('week', "timestamp") AS DATE) AS week, avg(is_correct) AS accuracy,
       CAST(count(*) AS BIGINT) AS feedbacks
FROM ({{clean_ledger}})
WHERE "timestamp" IS NOT NULL
GROUP BY 1
