-- Labelled sheet with amounts, names and debtors masked.
SELECT row_id, land, buk, belegart,
  CASE WHEN deb_name IS NOT NULL THEN '***MASKED***' END AS deb_name, rechnungsnummer, belegdatum,
  CASE WHEN betrag IS NOT NULL THEN '***MASKED***' END AS betrag, faellig,
  CASE WHEN debitor IS NOT NULL THEN '***MASKED***' END AS debitor, ampel, massnahme_2025, ma_drm, datum, tage,
  zahlbetr, wv, hinweise, rueckmeldung_erhalten, negativ, ticketnummer
FROM invoice_sheets
