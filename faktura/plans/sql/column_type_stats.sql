-- Type statistics of every raw text column of the labelled sheet.
WITH long AS (
  SELECT row_id, "column", value FROM invoice_sheets
  UNPIVOT INCLUDE NULLS (value FOR "column" IN (land, buk, belegart, deb_name, rechnungsnummer, belegdatum, betrag, faellig, debitor, ampel, massnahme_2025, ma_drm, datum, tage, zahlbetr, wv, hinweise, rueckmeldung_erhalten, negativ, ticketnummer))
), v AS (
  SELECT row_id, "column", value, lower(NULLIF(trim(CASE WHEN value IN ('', ' ', '-', '_', 'n/a', 'na', 'nan', 'None') THEN NULL ELSE value END), '')) AS c FROM long
), t AS (
  SELECT *, regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?') AS is_num, (CASE WHEN regexp_full_match(c, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(c, '%d.%m.%Y') WHEN regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(c, '%Y-%m-%d') WHEN regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(c, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(c, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(c, '%m/%d/%Y') END) IS NOT NULL AS is_date FROM v
)
SELECT "column",
  CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
  CAST(count(DISTINCT value) AS BIGINT) AS "distinct",
  avg(length(value)) AS avg_length,
  CASE WHEN count(value) > 0 THEN (count(*) FILTER (WHERE value IS NOT NULL AND is_num)) / count(value) END AS numeric_share,
  CASE WHEN count(value) > 0 THEN (count(*) FILTER (WHERE value IS NOT NULL AND is_date)) / count(value) END AS date_share,
  substr(arg_min(value, row_id) FILTER (WHERE value IS NOT NULL), 1, 80) AS first_value
FROM t
GROUP BY "column"
