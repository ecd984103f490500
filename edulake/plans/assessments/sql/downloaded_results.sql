-- builds on: assessment_archive_landing
SELECT
    district_id, downloaded_at, published_name, term_label,
    fields[list_position(names, 'TermName')] AS term_name,
    student_number,
    fields[list_position(names, 'Subject')] AS subject,
    try_cast(regexp_extract(fields[list_position(names, 'TestID')], '^-?[0-9]+$') AS BIGINT) AS test_id,
    try_strptime(
        regexp_extract(fields[list_position(names, 'TestStartDate')], '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y'
    )::DATE AS test_date,
    try_cast(regexp_extract(fields[list_position(names, 'TestScore')], '^-?[0-9]+$') AS INT) AS score,
    try_cast(regexp_extract(fields[list_position(names, 'TestMinutes')], '^-?[0-9]+$') AS INT) AS test_minutes
FROM assessment_lines
JOIN assessment_archive_landing USING (district_id, downloaded_at)
WHERE good AND file_name = 'AssessmentResults.csv' AND table_name = 'AssessmentResults'
