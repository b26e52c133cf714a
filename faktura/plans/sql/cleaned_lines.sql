-- Lines of both sheets, cleaned, with parsed amount and dates and the whole raw line as text.
WITH c AS (
  SELECT source_file = 'invoice_batch' AS is_new, row_id, massnahme_2025,
    CAST(to_json(struct_pack(land, buk, belegart, deb_name, rechnungsnummer, belegdatum, betrag, faellig, debitor, ampel, massnahme_2025, ma_drm,
      datum, tage, zahlbetr, wv, hinweise, rueckmeldung_erhalten, negativ, ticketnummer)) AS VARCHAR) AS line,
    lower(NULLIF(trim(CASE WHEN land IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE land END), '')) AS c_land,
    lower(NULLIF(trim(CASE WHEN buk IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE buk END), '')) AS c_buk,
    lower(NULLIF(trim(CASE WHEN belegart IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE belegart END), '')) AS c_belegart,
    lower(NULLIF(trim(CASE WHEN debitor IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE debitor END), '')) AS c_debitor,
    lower(NULLIF(trim(CASE WHEN ampel IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE ampel END), '')) AS c_ampel,
    lower(NULLIF(trim(CASE WHEN negativ IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE negativ END), '')) AS c_negativ,
    lower(NULLIF(trim(CASE WHEN rueckmeldung_erhalten IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE rueckmeldung_erhalten END), '')) AS c_rueckmeldung_erhalten,
    lower(NULLIF(trim(CASE WHEN rechnungsnummer IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE rechnungsnummer END), '')) AS c_rechnungsnummer,
    lower(NULLIF(trim(CASE WHEN betrag IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE betrag END), '')) AS c_betrag,
    lower(NULLIF(trim(CASE WHEN belegdatum IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE belegdatum END), '')) AS c_belegdatum,
    lower(NULLIF(trim(CASE WHEN faellig IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE faellig END), '')) AS c_faellig,
    lower(NULLIF(trim(CASE WHEN datum IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE datum END), '')) AS c_datum
  FROM ({{load_invoice_sheets}})
), p AS (
  SELECT * EXCLUDE (c_belegdatum, c_faellig, c_datum),
  CASE WHEN regexp_full_match(c_belegdatum, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(c_belegdatum, '%d.%m.%Y')
       WHEN regexp_full_match(c_belegdatum, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(c_belegdatum, '%Y-%m-%d')
       WHEN regexp_full_match(c_belegdatum, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(c_belegdatum, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(c_belegdatum, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(c_belegdatum, '%m/%d/%Y') END AS belegdatum,
  CASE WHEN regexp_full_match(c_faellig, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(c_faellig, '%d.%m.%Y')
       WHEN regexp_full_match(c_faellig, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(c_faellig, '%Y-%m-%d')
       WHEN regexp_full_match(c_faellig, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(c_faellig, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(c_faellig, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(c_faellig, '%m/%d/%Y') END AS faellig,
  CASE WHEN regexp_full_match(c_datum, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(c_datum, '%d.%m.%Y')
       WHEN regexp_full_match(c_datum, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(c_datum, '%Y-%m-%d')
       WHEN regexp_full_match(c_datum, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(c_datum, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(c_datum, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(c_datum, '%m/%d/%Y') END AS datum,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(c_betrag, '\s', '', 'g'),
    '\.(\d{3})(\D|$)', '\1\2', 'g'), '\.(\d{3})(\D|$)', '\1\2', 'g'), ',', '.', 'g') AS amount_text
  FROM c
)
SELECT is_new, row_id, line, massnahme_2025, c_land AS land, c_buk AS buk, c_belegart AS belegart, c_debitor AS debitor, c_ampel AS ampel, c_negativ AS negativ, c_rueckmeldung_erhalten AS rueckmeldung_erhalten,
  NULLIF(regexp_replace(c_rechnungsnummer, '[^a-z0-9]', '', 'g'), '') AS number, belegdatum, datum,
  CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(amount_text AS DOUBLE) END AS betrag_parsed,
  CAST(floor(date_diff('second', belegdatum, faellig) / 86400.0) AS BIGINT) AS tage_bis_faellig
FROM p
