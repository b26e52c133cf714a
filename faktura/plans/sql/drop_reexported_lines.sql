-- One line of each group that is equal in every column but the line id.
SELECT source_file, min(row_id) AS row_id, count(*) AS copies
FROM ({{load_invoice_sheets}})
GROUP BY source_file, land, buk, belegart, deb_name, rechnungsnummer, belegdatum, betrag, faellig, debitor, ampel, massnahme_2025, ma_drm,
         datum, tage, zahlbetr, wv, hinweise, rueckmeldung_erhalten, negativ, ticketnummer
