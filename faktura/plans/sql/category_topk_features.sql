-- Top-10 values of land, buk and negativ; rarer values pooled as Other, missing as unbekannt.
WITH r AS (SELECT * FROM ({{pattern_rows}})),
long AS (
  SELECT row_id, 'land_topk' AS feature, COALESCE(land, 'nan') AS v FROM r
  UNION ALL SELECT row_id, 'buk_topk', COALESCE(buk, 'nan') FROM r
  UNION ALL SELECT row_id, 'negativ_topk', COALESCE(negativ, 'nan') FROM r
), top AS (
  SELECT feature, v FROM (
    SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, v) AS rn
    FROM long GROUP BY feature, v) WHERE rn <= 10
)
SELECT l.row_id, l.feature,
  CASE WHEN t.v IS NULL THEN 'Other' WHEN l.v = 'nan' THEN 'unbekannt' ELSE l.v END AS value
FROM long l LEFT JOIN top t ON t.feature = l.feature AND t.v = l.v
