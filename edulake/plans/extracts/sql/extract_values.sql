-- builds on: extract_records
WITH fields AS (
    SELECT
        district_id, source_table, query_expression, run_at, is_current, page_number, position, record,
        unnest(json_keys(record)) AS field_name
    FROM extract_records
)
SELECT
    * EXCLUDE (record),
    json_extract_string(record, '/' || field_name) AS value,
    regexp_matches(lower(field_name), '^ssn$|password|pw$') AS is_sensitive
FROM fields
WHERE value IS NOT NULL
