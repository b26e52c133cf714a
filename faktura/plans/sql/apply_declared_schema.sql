-- The labelled sheet typed by the risk trainer's declared schema.
WITH raw AS (
  SELECT *, CASE WHEN belegdatum IN ('', '-') THEN NULL ELSE trim(belegdatum) END AS b_txt, CASE WHEN faellig IN ('', '-') THEN NULL ELSE trim(faellig) END AS f_txt FROM invoice_sheets
), parsed AS (
  SELECT *, CASE WHEN regexp_full_match(b_txt, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(b_txt, '%d.%m.%Y') WHEN regexp_full_match(b_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(b_txt, '%Y-%m-%d') WHEN regexp_full_match(b_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(b_txt, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(b_txt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(b_txt, '%m/%d/%Y') END AS b_day, CASE WHEN regexp_full_match(b_txt, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(b_txt, '%m.%d.%Y') END AS b_month,
            CASE WHEN regexp_full_match(f_txt, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(f_txt, '%d.%m.%Y') WHEN regexp_full_match(f_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(f_txt, '%Y-%m-%d') WHEN regexp_full_match(f_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f_txt, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(f_txt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(f_txt, '%m/%d/%Y') END AS f_day, CASE WHEN regexp_full_match(f_txt, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(f_txt, '%m.%d.%Y') END AS f_month FROM raw
), share AS (
  SELECT count(b_day) < 0.6 * count(b_txt) AS b_retry, count(f_day) < 0.6 * count(f_txt) AS f_retry FROM parsed
), money AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(replace(betrag, '€', ''), 'EUR', ''), ' ', ''), '[^0-9,.\-]', '', 'g'), '\s', '', 'g'), '\.(\d{3})(\D|$)', '\1\2', 'g'), '\.(\d{3})(\D|$)', '\1\2', 'g'), ',', '.', 'g') AS amount_text FROM parsed)
SELECT row_id,
  CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(amount_text AS DOUBLE) END AS betrag_parsed,
  CASE WHEN (SELECT b_retry FROM share) THEN COALESCE(b_day, b_month) ELSE b_day END AS belegdatum,
  CASE WHEN (SELECT f_retry FROM share) THEN COALESCE(f_day, f_month) ELSE f_day END AS faellig,
  lower(trim(COALESCE(rueckmeldung_erhalten, ''))) IN ('x', 'ja', 'true', '1', 'yes') AS rueckmeldung_erhalten, lower(trim(COALESCE(negativ, ''))) IN ('x', 'ja', 'true', '1', 'yes') AS negativ,
  COALESCE(deb_name, '') AS deb_name, COALESCE(massnahme_2025, '') AS massnahme_2025, COALESCE(hinweise, '') AS hinweise,
  COALESCE(land, '') AS land, COALESCE(buk, '') AS buk, COALESCE(rechnungsnummer, '') AS rechnungsnummer,
  COALESCE(debitor, '') AS debitor, COALESCE(ampel, '') AS ampel
FROM money
