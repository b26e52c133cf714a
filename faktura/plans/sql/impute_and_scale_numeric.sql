-- Median-imputed values divided by the population standard deviation.
WITH p AS (SELECT row_id, betrag_parsed AS a, CAST(tage_bis_faellig AS DOUBLE) AS t FROM ({{prepared_sheets}})),
m AS (SELECT CAST(quantile_cont(a, 0.5) AS DOUBLE) AS ma, CAST(quantile_cont(t, 0.5) AS DOUBLE) AS mt FROM p),
i AS (SELECT row_id, COALESCE(a, ma) AS a, COALESCE(t, mt) AS t FROM p, m),
s AS (SELECT CASE WHEN stddev_pop(a) = 0 THEN 1.0 ELSE stddev_pop(a) END AS sa,
             CASE WHEN stddev_pop(t) = 0 THEN 1.0 ELSE stddev_pop(t) END AS st FROM i)
SELECT row_id, a / sa AS betrag_parsed_scaled, t / st AS tage_bis_faellig_scaled FROM i, s
