-- Share of each country within each company code, top ten per company code.
WITH pairs AS (
  SELECT buk, land, count(*) AS lines FROM ({{prepared_sheets}})
  WHERE buk IS NOT NULL AND land IS NOT NULL GROUP BY buk, land
), s AS (
  SELECT buk, land, lines, lines / sum(lines) OVER (PARTITION BY buk) AS share FROM pairs
), r AS (
  SELECT *, row_number() OVER (PARTITION BY buk ORDER BY share DESC, lines DESC, land) AS rank FROM s
)
SELECT buk, land, CAST(lines AS BIGINT) AS lines, share, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
