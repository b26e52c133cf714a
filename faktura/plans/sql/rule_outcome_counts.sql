-- Batch lines per deciding rule, over the DuckDB form of the cascade.
SELECT rule_name, count(*) AS lines
FROM ({{apply_business_rules}}) AS ruled
GROUP BY rule_name
