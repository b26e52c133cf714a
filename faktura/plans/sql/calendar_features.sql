-- German calendar features of the issue date of pattern lines (traffic light 1 to 3).
SELECT row_id,
  COALESCE(['Montag', 'Dienstag', 'Mittwoch', 'Donnerstag', 'Freitag', 'Samstag', 'Sonntag'][isodow(belegdatum)], 'Unbekannt') AS weekday,
  CASE WHEN belegdatum IS NULL THEN 'Unbekannt' WHEN isodow(belegdatum) >= 6 THEN 'Wochenende' ELSE 'Werktag' END AS is_weekend,
  COALESCE(['Januar', 'Februar', 'März', 'April', 'Mai', 'Juni', 'Juli', 'August', 'September', 'Oktober',
            'November', 'Dezember'][month(belegdatum)], 'Unbekannt') AS month,
  CASE WHEN belegdatum IS NULL THEN 'Unbekannt' ELSE 'Q' || quarter(belegdatum) END AS quarter
FROM ({{prepared_sheets}})
WHERE light IN (1, 2, 3)
