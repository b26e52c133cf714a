-- Model-ready risk features of every labelled line.
WITH d AS (SELECT * FROM ({{apply_declared_schema}})),
e AS (SELECT *, CAST(floor(date_diff('second', belegdatum, faellig) / 86400.0) AS BIGINT) AS days FROM d)
SELECT row_id,
  CASE WHEN regexp_full_match(trim(ampel), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND TRY_CAST(trim(ampel) AS DOUBLE) >= 2 THEN 1 ELSE 0 END AS label,
  CASE WHEN betrag_parsed IS NOT NULL THEN ln(1 + greatest(betrag_parsed, 0.0)) END AS betrag_log,
  days AS tage_bis_faellig,
  CASE WHEN COALESCE(days, 0) < 0 THEN 1 ELSE 0 END AS ist_ueberfaellig,
  CAST(negativ AS INTEGER) AS negativ, CAST(rueckmeldung_erhalten AS INTEGER) AS rueckmeldung,
  deb_name || ' ' || massnahme_2025 || ' ' || hinweise AS notes_text
FROM e
