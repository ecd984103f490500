-- builds on: extract_values
WITH extracts AS (
    SELECT
        district_id, source_table, query_expression, records_received AS records,
        CASE source_table
            WHEN 'students' THEN ['id', 'student_number', 'lastfirst', 'grade_level', 'home_room', 'gender', 'ssn']
            WHEN 'attendance' THEN ['id', 'studentid', 'att_date', 'attendance_codeid', 'att_comment', 'ccid']
            WHEN 'spenrollments' THEN ['id', 'studentid', 'enter_date', 'exit_date']
        END AS requested
    FROM extract_run_audit
    WHERE is_current
),
mentions AS (
    SELECT district_id, source_table, query_expression, field_name AS column_name, run_at, is_current
    FROM extract_values
    UNION ALL
    SELECT district_id, source_table, query_expression, unnest(requested), NULL, false FROM extracts
),
counted AS (
    SELECT
        district_id, source_table, query_expression, column_name,
        count(*) FILTER (is_current) AS filled, max(run_at) AS last_seen_at
    FROM mentions
    GROUP BY ALL
)
SELECT
    district_id, source_table, query_expression, column_name,
    CASE
        WHEN regexp_matches(lower(column_name), '^ssn$|password|pw$') THEN 'sensitive'
        WHEN NOT list_contains(requested, column_name) THEN 'unrequested'
        WHEN filled > 0 THEN 'landed'
        WHEN records = 0 THEN 'no_records'
        WHEN last_seen_at IS NOT NULL THEN 'stopped'
        ELSE 'never_arrived'
    END AS status,
    records, filled, last_seen_at
FROM counted
JOIN extracts USING (district_id, source_table, query_expression)
