-- builds on: extract_values
WITH runs AS (
    SELECT
        district_id, source_table, query_expression, run_at,
        lead(run_at) OVER (PARTITION BY district_id, source_table, query_expression ORDER BY run_at) AS next_at
    FROM extract_run_audit
    WHERE complete
),
last_records AS (
    SELECT
        district_id, source_table, query_expression, run_at, page_number, position,
        try_cast(regexp_extract(value, '^-?[0-9]+$') AS BIGINT) AS record_key
    FROM extract_values
    WHERE field_name = if(source_table IN ('users', 'storedgrades'), 'dcid', 'id') AND record_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY district_id, source_table, query_expression, run_at, record_key
        ORDER BY page_number DESC, position DESC
    ) = 1
),
sides AS (
    SELECT
        district_id, source_table, query_expression, record_key, field_name, value,
        unnest([run_at, next_at]) AS compared_at, unnest([true, false]) AS is_new
    FROM extract_values
    JOIN last_records USING (district_id, source_table, query_expression, run_at, page_number, position)
    JOIN runs USING (district_id, source_table, query_expression, run_at)
    WHERE NOT is_sensitive
),
fields AS (
    SELECT
        district_id, source_table, query_expression, compared_at AS run_at, record_key, field_name,
        max(value) FILTER (is_new) AS new_value, max(value) FILTER (NOT is_new) AS old_value
    FROM sides
    WHERE compared_at IS NOT NULL
    GROUP BY ALL
),
records AS (
    SELECT
        district_id, source_table, query_expression, run_at, record_key,
        CASE 0 WHEN count(old_value) THEN 'inserted' WHEN count(new_value) THEN 'deleted' ELSE 'updated' END
            AS change_type,
        string_agg(field_name, ',' ORDER BY field_name) FILTER (new_value IS DISTINCT FROM old_value) AS differing
    FROM fields
    GROUP BY ALL
)
SELECT * EXCLUDE (differing), if(change_type = 'updated', differing, NULL) AS changed_fields
FROM records
WHERE differing IS NOT NULL
