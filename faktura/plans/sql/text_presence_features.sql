-- Presence and length bucket of the notes text of pattern lines.
SELECT row_id,
  CASE WHEN trim(COALESCE(hinweise, '')) = '' THEN 'leer' ELSE 'gefüllt' END AS non_empty,
  CASE WHEN length(COALESCE(hinweise, '')) <= 50 THEN '<= 50 Zeichen'
       WHEN length(COALESCE(hinweise, '')) <= 200 THEN '<= 200 Zeichen' ELSE '> 200 Zeichen' END AS length_bucket
FROM ({{pattern_rows}})
