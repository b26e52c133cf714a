-- Share of lines above 50,000 with traffic light 2 or 3.
WITH c AS (
  SELECT count(*) FILTER (WHERE betrag_parsed > 50000) AS cr,
         count(*) FILTER (WHERE betrag_parsed > 50000 AND light IN (2, 3)) AS mr
  FROM ({{prepared_sheets}})
)
SELECT CAST(cr AS BIGINT) AS condition_rows, CAST(mr AS BIGINT) AS matching_rows,
       CASE WHEN cr > 0 THEN mr / cr END AS share, CAST(0.7 AS DOUBLE) AS declared,
       COALESCE(CASE WHEN cr > 0 THEN mr / cr END >= 0.7, false) AS holds
FROM c
