-- Counts of actual against predicted action over the full catalog grid.
WITH e AS (SELECT * FROM ({{action_eval_rows}})),
grid AS (SELECT label AS actual, unnest((SELECT list(label) FROM action_catalog)) AS predicted FROM action_catalog),
c AS (SELECT actual, predicted, count(*) AS n FROM e GROUP BY actual, predicted)
SELECT g.actual, g.predicted, CAST(COALESCE(c.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN c ON c.actual = g.actual AND c.predicted = g.predicted
