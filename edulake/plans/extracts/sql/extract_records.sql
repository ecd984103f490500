-- builds on: extract_run_audit
WITH delivered AS (
    SELECT
        district_id, source_table, query_expression, run_at, is_current, page_number,
        generate_subscripts(records, 1) AS position, unnest(records) AS record
    FROM checked_pages
    JOIN extract_run_audit USING (district_id, source_table, query_expression, run_at)
    WHERE good AND complete
)
SELECT
    *,
    try_cast(regexp_extract(record ->> 'id', '^-?[0-9]+$') AS BIGINT) AS id,
    try_cast(regexp_extract(record ->> 'schoolid', '^-?[0-9]+$') AS BIGINT) AS schoolid,
    try_cast(regexp_extract(record ->> 'studentid', '^-?[0-9]+$') AS BIGINT) AS studentid,
    try_cast(regexp_extract(record ->> 'student_number', '^-?[0-9]+$') AS BIGINT) AS student_number,
    try_cast(regexp_extract(record ->> 'attendance_codeid', '^-?[0-9]+$') AS BIGINT) AS attendance_codeid,
    try_cast(regexp_extract(record ->> 'person_id', '^-?[0-9]+$') AS BIGINT) AS person_id,
    try_cast(regexp_extract(record ->> 'relatedperson_id', '^-?[0-9]+$') AS BIGINT) AS relatedperson_id,
    try_cast(regexp_extract(record ->> 'yearid', '^-?[0-9]+$') AS INT) AS yearid,
    try_cast(regexp_extract(record ->> 'enroll_status', '^-?[0-9]+$') AS INT) AS enroll_status,
    try_cast(regexp_extract(record ->> 'grade_level', '^-?[0-9]+$') AS INT) AS grade_level,
    try_cast(regexp_extract(record ->> 'insession', '^-?[0-9]+$') AS INT) AS insession,
    try_cast(regexp_extract(record ->> 'att_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS att_date,
    try_cast(regexp_extract(record ->> 'dob', '^\d{4}-\d\d-\d\d$') AS DATE) AS dob,
    try_cast(regexp_extract(record ->> 'entrydate', '^\d{4}-\d\d-\d\d$') AS DATE) AS entrydate,
    try_cast(regexp_extract(record ->> 'exitdate', '^\d{4}-\d\d-\d\d$') AS DATE) AS exitdate,
    try_cast(regexp_extract(record ->> 'date_value', '^\d{4}-\d\d-\d\d$') AS DATE) AS date_value,
    record ->> 'att_mode_code' AS att_mode_code,
    record ->> 'att_comment' AS att_comment,
    record ->> 'lastfirst' AS lastfirst,
    record ->> 'home_room' AS home_room
FROM delivered
