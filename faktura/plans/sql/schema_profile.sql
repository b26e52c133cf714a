-- Type, non-null count, null percentage and position of every column of the labelled sheet.
WITH c AS (SELECT 'row_id' AS "column", 'bigint' AS data_type, count(row_id) AS non_null, 1 AS position FROM invoice_sheets UNION ALL SELECT 'land' AS "column", 'string' AS data_type, count(land) AS non_null, 2 AS position FROM invoice_sheets UNION ALL SELECT 'buk' AS "column", 'string' AS data_type, count(buk) AS non_null, 3 AS position FROM invoice_sheets UNION ALL SELECT 'belegart' AS "column", 'string' AS data_type, count(belegart) AS non_null, 4 AS position FROM invoice_sheets UNION ALL SELECT 'deb_name' AS "column", 'string' AS data_type, count(deb_name) AS non_null, 5 AS position FROM invoice_sheets UNION ALL SELECT 'rechnungsnummer' AS "column", 'string' AS data_type, count(rechnungsnummer) AS non_null, 6 AS position FROM invoice_sheets UNION ALL SELECT 'belegdatum' AS "column", 'string' AS data_type, count(belegdatum) AS non_null, 7 AS position FROM invoice_sheets UNION ALL SELECT 'betrag' AS "column", 'string' AS data_type, count(betrag) AS non_null, 8 AS position FROM invoice_sheets UNION ALL SELECT 'faellig' AS "column", 'string' AS data_type, count(faellig) AS non_null, 9 AS position FROM invoice_sheets UNION ALL SELECT 'debitor' AS "column", 'string' AS data_type, count(debitor) AS non_null, 10 AS position FROM invoice_sheets UNION ALL SELECT 'ampel' AS "column", 'string' AS data_type, count(ampel) AS non_null, 11 AS position FROM invoice_sheets UNION ALL SELECT 'massnahme_2025' AS "column", 'string' AS data_type, count(massnahme_2025) AS non_null, 12 AS position FROM invoice_sheets UNION ALL SELECT 'ma_drm' AS "column", 'string' AS data_type, count(ma_drm) AS non_null, 13 AS position FROM invoice_sheets UNION ALL SELECT 'datum' AS "column", 'string' AS data_type, count(datum) AS non_null, 14 AS position FROM invoice_sheets UNION ALL SELECT 'tage' AS "column", 'string' AS data_type, count(tage) AS non_null, 15 AS position FROM invoice_sheets UNION ALL SELECT 'zahlbetr' AS "column", 'string' AS data_type, count(zahlbetr) AS non_null, 16 AS position FROM invoice_sheets UNION ALL SELECT 'wv' AS "column", 'string' AS data_type, count(wv) AS non_null, 17 AS position FROM invoice_sheets UNION ALL SELECT 'hinweise' AS "column", 'string' AS data_type, count(hinweise) AS non_null, 18 AS position FROM invoice_sheets UNION ALL SELECT 'rueckmeldung_erhalten' AS "column", 'string' AS data_type, count(rueckmeldung_erhalten) AS non_null, 19 AS position FROM invoice_sheets UNION ALL SELECT 'negativ' AS "column", 'string' AS data_type, count(negativ) AS non_null, 20 AS position FROM invoice_sheets UNION ALL SELECT 'ticketnummer' AS "column", 'string' AS data_type, count(ticketnummer) AS non_null, 21 AS position FROM invoice_sheets)
SELECT "column", data_type, CAST(non_null AS BIGINT) AS non_null,
       CASE WHEN (SELECT count(*) FROM invoice_sheets) > 0
            THEN round_even(100.0 * ((SELECT count(*) FROM invoice_sheets) - non_null) / (SELECT count(*) FROM invoice_sheets), 2)
            ELSE 0.0 END AS null_pct,
       CAST(position AS INTEGER) AS position
FROM c
