-- Labelled and batch sheets stacked by column name, tagged with their source.
SELECT row_id, 'invoice_sheets' AS source_file, land, buk, belegart, deb_name, rechnungsnummer, belegdatum, betrag,
       faellig, debitor, ampel, massnahme_2025, ma_drm, datum, tage, zahlbetr, wv, hinweise, rueckmeldung_erhalten,
       negativ, ticketnummer
FROM invoice_sheets
UNION ALL
SELECT row_id, 'invoice_batch', land, buk, belegart, deb_name, rechnungsnummer, belegdatum, betrag, faellig, debitor,
       ampel, NULL, NULL, NULL, NULL, NULL, NULL, hinweise, rueckmeldung_erhalten, negativ, ticketnummer
FROM invoice_batch
