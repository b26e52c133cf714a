-- Shares of every feature value in history and batch; figures in ten bands.
WITH l AS MATERIALIZED ({{cleaned_lines}}), edges AS (
  SELECT list(quantile) AS j, [quantile_disc(betrag_parsed, 0.1), quantile_disc(betrag_parsed, 0.2), quantile_disc(betrag_parsed, 0.3), quantile_disc(betrag_parsed, 0.4), quantile_disc(betrag_parsed, 0.5), quantile_disc(betrag_parsed, 0.6), quantile_disc(betrag_parsed, 0.7), quantile_disc(betrag_parsed, 0.8), quantile_disc(betrag_parsed, 0.9)] AS amounts,
         [quantile_disc(tage_bis_faellig, 0.1), quantile_disc(tage_bis_faellig, 0.2), quantile_disc(tage_bis_faellig, 0.3), quantile_disc(tage_bis_faellig, 0.4), quantile_disc(tage_bis_faellig, 0.5), quantile_disc(tage_bis_faellig, 0.6), quantile_disc(tage_bis_faellig, 0.7), quantile_disc(tage_bis_faellig, 0.8), quantile_disc(tage_bis_faellig, 0.9)] AS days
  FROM l, (SELECT 1 AS quantile) WHERE NOT is_new
), v AS (
  SELECT is_new, unnest([
    {'feature': 'land', 'value': land},
    {'feature': 'buk', 'value': buk},
    {'feature': 'belegart', 'value': belegart},
    {'feature': 'debitor', 'value': debitor},
    {'feature': 'ampel', 'value': ampel},
    {'feature': 'negativ', 'value': negativ},
    {'feature': 'rueckmeldung_erhalten', 'value': rueckmeldung_erhalten},
    {'feature': 'betrag_parsed', 'value': CASE WHEN betrag_parsed IS NOT NULL THEN CAST(len(list_filter(amounts, lambda e: e < betrag_parsed)) AS VARCHAR) END},
    {'feature': 'tage_bis_faellig', 'value': CASE WHEN tage_bis_faellig IS NOT NULL THEN CAST(len(list_filter(days, lambda e: e < tage_bis_faellig)) AS VARCHAR) END}
  ], recursive := true)
  FROM l, edges
), s AS (
  SELECT feature, value, count(*) FILTER (NOT is_new) / (SELECT count(*) FROM l WHERE NOT is_new) AS h,
         count(*) FILTER (is_new) / (SELECT count(*) FROM l WHERE is_new) AS b
  FROM v GROUP BY feature, value
)
SELECT feature, sum((greatest(b, 0.0001) - greatest(h, 0.0001)) * ln(greatest(b, 0.0001) / greatest(h, 0.0001))) AS psi,
       COALESCE(sum(b) FILTER (h = 0), 0) AS new_share, COALESCE(sum(h) FILTER (value IS NULL), 0) AS history_nulls,
       COALESCE(sum(b) FILTER (value IS NULL), 0) AS batch_nulls
FROM s GROUP BY feature
