-- Verdicts and corrections per Monday-started week and reviewer.
SELECT week, reviewer, verdicts, corrections, corrections / verdicts AS correction_share,
       verdicts / sum(verdicts) OVER (PARTITION BY week) AS week_share
FROM (
  SELECT CAST(date_trunc('week', "timestamp") AS DATE) AS week, coalesce(nullif("user", ''), 'Unbekannt') AS reviewer,
         CAST(count(*) AS BIGINT) AS verdicts, CAST(count(*) FILTER (WHERE is_correct = 0) AS BIGINT) AS corrections
  FROM ({{clean_ledger}})
  WHERE "timestamp" IS NOT NULL
  GROUP BY 1, 2
)
