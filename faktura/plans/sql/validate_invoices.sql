-- Entry errors and warnings per batch line.
WITH v AS (
  SELECT row_id, buk, debitor,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      CASE WHEN betrag IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE betrag END,
      '\s', '', 'g'), '\.(\d{3})(\D|$)', '\1\2', 'g'), '\.(\d{3})(\D|$)', '\1\2', 'g'), ',', '.', 'g') AS amount_text,
    CASE WHEN regexp_matches(ampel, '[0-9]') THEN TRY_CAST(regexp_extract(ampel, '([0-9]+)', 1) AS INTEGER)
         WHEN lower(trim(ampel)) IN ('grün', 'gruen') THEN 1 WHEN lower(trim(ampel)) = 'gelb' THEN 2
         WHEN lower(trim(ampel)) = 'rot' THEN 3 END AS light,
    COALESCE(try_strptime(trim(belegdatum), '%Y-%m-%d'), try_strptime(trim(belegdatum), '%d.%m.%Y')) AS issue,
    COALESCE(try_strptime(trim(faellig), '%Y-%m-%d'), try_strptime(trim(faellig), '%d.%m.%Y')) AS due
  FROM invoice_batch
), a AS (
  SELECT *, CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(amount_text AS DOUBLE) END AS amount
  FROM v
)
SELECT row_id,
  list_filter([CASE WHEN amount IS NULL THEN 'amount_missing' END,
               CASE WHEN amount <= 0 THEN 'amount_not_positive' END,
               CASE WHEN light IS NULL THEN 'light_invalid' END,
               CASE WHEN buk IS NULL OR trim(buk) = '' OR debitor IS NULL OR trim(debitor) = '' THEN 'keys_missing' END],
              lambda x: x IS NOT NULL) AS errors,
  list_filter([CASE WHEN amount > 1000000 THEN 'amount_high' END,
               CASE WHEN due < issue THEN 'due_before_issue' END], lambda x: x IS NOT NULL) AS warnings,
  len(list_filter([CASE WHEN amount IS NULL THEN 'amount_missing' END,
               CASE WHEN amount <= 0 THEN 'amount_not_positive' END,
               CASE WHEN light IS NULL THEN 'light_invalid' END,
               CASE WHEN buk IS NULL OR trim(buk) = '' OR debitor IS NULL OR trim(debitor) = '' THEN 'keys_missing' END],
              lambda x: x IS NOT NULL)) = 0 AS accepted
FROM a
