-- builds on: extract_values
SELECT district_id, source_table, query_expression, field_name, value
FROM extract_values
WHERE is_current AND NOT is_sensitive
