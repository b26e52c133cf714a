-- Counts of every generated feature value against every traffic-light class (zeros included).
WITH r AS (SELECT row_id, target FROM ({{pattern_rows}})),
cal AS (UNPIVOT ({{calendar_features}}) ON weekday, is_weekend, month, quarter INTO NAME f VALUE value),
amt AS (UNPIVOT ({{amount_pattern_features}}) ON round_0, round_2, zero_check, quantile_bucket, extreme_high
        INTO NAME f VALUE value),
txt AS (UNPIVOT ({{text_presence_features}}) ON non_empty, length_bucket INTO NAME f VALUE value),
long AS (
  SELECT row_id, 'belegdatum_' || f AS feature, value FROM cal
  UNION ALL SELECT row_id, 'betrag_parsed_' || f, value FROM amt
  UNION ALL SELECT row_id, feature, value FROM ({{category_topk_features}})
  UNION ALL SELECT row_id, 'hinweise_' || f, value FROM txt
),
j AS (SELECT l.feature, l.value, r.target FROM long l JOIN r ON r.row_id = l.row_id),
cells AS (SELECT DISTINCT feature, value, unnest((SELECT list(DISTINCT target) FROM r)) AS target FROM j),
counts AS (SELECT feature, value, target, count(*) AS n FROM j GROUP BY feature, value, target)
SELECT c.feature, c.value, CAST(c.target AS INTEGER) AS target, CAST(COALESCE(n.n, 0) AS BIGINT) AS count
FROM cells c LEFT JOIN counts n ON n.feature = c.feature AND n.value = c.value AND n.target = c.target
