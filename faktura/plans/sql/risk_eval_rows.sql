-- Sheet and batch lines with their latest non-null risk score and binary light label.
WITH lines AS (SELECT row_id, ampel FROM invoice_sheets UNION ALL SELECT row_id, ampel FROM invoice_batch),
ranked AS (
  SELECT row_id, risk_score,
         row_number() OVER (PARTITION BY row_id ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM model_scores WHERE risk_score IS NOT NULL
)
SELECT l.row_id, r.risk_score AS score,
       CASE WHEN regexp_full_match(trim(l.ampel), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND TRY_CAST(trim(l.ampel) AS DOUBLE) >= 2 THEN 1 ELSE 0 END AS y
FROM lines l JOIN ranked r ON l.row_id = r.row_id AND r.rn = 1
