-- German confidence label with whole percent and the amount as German currency text.
WITH s AS (SELECT row_id, least(greatest(COALESCE(final_confidence, 1.0), 0.0), 1.0) AS p FROM ({{score_invoice_batch}})),
a AS (
  SELECT row_id,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      lower(NULLIF(trim(CASE WHEN betrag IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE betrag END), '')),
      '\s', '', 'g'), '\.(\d{3})(\D|$)', '\1\2', 'g'), '\.(\d{3})(\D|$)', '\1\2', 'g'), ',', '.', 'g') AS amount_text
  FROM invoice_batch
), x AS (
  SELECT row_id, CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(amount_text AS DOUBLE) END AS amount
  FROM a
)
SELECT s.row_id,
  CASE WHEN p >= 0.95 THEN 'Sehr hoch' WHEN p >= 0.8 THEN 'Hoch' WHEN p >= 0.6 THEN 'Mittel' ELSE 'Niedrig' END
    || ' (' || CAST(CAST(round_even(p * 100, 0) AS BIGINT) AS VARCHAR) || '%)' AS confidence_text,
  CASE WHEN x.amount IS NULL THEN 'n/a'
       ELSE translate(printf('%,.2f', round_even(x.amount, 2)), ',.', '.,') || '€' END AS amount_text
FROM s JOIN x ON x.row_id = s.row_id
