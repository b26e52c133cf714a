-- Sheet lines cleaned (null-likes, trim, lower) with parsed amount, dates and day difference.
WITH c AS (
  SELECT row_id,
    lower(NULLIF(trim(CASE WHEN land IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE land END), '')) AS land,
    lower(NULLIF(trim(CASE WHEN buk IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE buk END), '')) AS buk,
    lower(NULLIF(trim(CASE WHEN ampel IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE ampel END), '')) AS ampel,
    lower(NULLIF(trim(CASE WHEN betrag IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE betrag END), '')) AS betrag,
    lower(NULLIF(trim(CASE WHEN belegdatum IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE belegdatum END), '')) AS belegdatum,
    lower(NULLIF(trim(CASE WHEN faellig IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE faellig END), '')) AS faellig,
    lower(NULLIF(trim(CASE WHEN hinweise IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE hinweise END), '')) AS hinweise,
    lower(NULLIF(trim(CASE WHEN negativ IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE negativ END), '')) AS negativ,
    massnahme_2025
  FROM invoice_sheets
), p AS (
  SELECT *,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(betrag, '\s', '', 'g'),
      '\.(\d{3})(\D|$)', '\1\2', 'g'), '\.(\d{3})(\D|$)', '\1\2', 'g'), ',', '.', 'g') AS amount_text,
    CASE WHEN regexp_full_match(belegdatum, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(belegdatum, '%d.%m.%Y')
         WHEN regexp_full_match(belegdatum, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(belegdatum, '%Y-%m-%d')
         WHEN regexp_full_match(belegdatum, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(belegdatum, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(belegdatum, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(belegdatum, '%m/%d/%Y') END AS issue,
    CASE WHEN regexp_full_match(faellig, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(faellig, '%d.%m.%Y')
         WHEN regexp_full_match(faellig, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(faellig, '%Y-%m-%d')
         WHEN regexp_full_match(faellig, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(faellig, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(faellig, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(faellig, '%m/%d/%Y') END AS due
  FROM c
)
SELECT row_id, land, buk, ampel, hinweise, negativ, massnahme_2025, issue AS belegdatum, due AS faellig,
  CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(amount_text AS DOUBLE) END AS betrag_parsed,
  CAST(floor(date_diff('second', issue, due) / 86400.0) AS BIGINT) AS tage_bis_faellig,
  CASE WHEN regexp_matches(ampel, '[0-9]') THEN TRY_CAST(regexp_extract(ampel, '([0-9]+)', 1) AS INTEGER)
       WHEN ampel IN ('grün', 'gruen') THEN 1 WHEN ampel = 'gelb' THEN 2 WHEN ampel = 'rot' THEN 3 END AS light
FROM p
