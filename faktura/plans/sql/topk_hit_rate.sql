-- Share of evaluation rows whose actual action is among the three most probable.
WITH e AS (SELECT * FROM ({{action_eval_rows}})),
items AS (SELECT row_id, actual, unnest(probs) AS p, unnest(range(len(probs))) AS idx FROM e),
ranked AS (
  SELECT i.row_id, i.actual, c.label,
         row_number() OVER (PARTITION BY i.row_id ORDER BY i.p DESC, i.idx) AS r
  FROM items i JOIN action_catalog c ON c.class_index = i.idx
), hits AS (SELECT row_id, bool_or(label = actual AND r <= 3) AS hit FROM ranked GROUP BY row_id)
SELECT 3 AS k, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS hits,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE hit)) / count(*) END AS hit_rate
FROM hits
