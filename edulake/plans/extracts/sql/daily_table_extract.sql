-- builds on: landed_values
SELECT
    district_id, source_table, query_expression, run_at,
    source_table || if(query_expression = '', '', '_q')
        || regexp_replace(query_expression, '[^\pL\pN-]', '', 'g') AS file_stem,
    records_received AS row_count,
    coalesce(string_agg(DISTINCT field_name, ',' ORDER BY field_name), '') AS field_names,
    count(value) AS value_count
FROM extract_run_audit
LEFT JOIN landed_values USING (district_id, source_table, query_expression)
WHERE is_current AND source_table <> 'attendance'
GROUP BY ALL
