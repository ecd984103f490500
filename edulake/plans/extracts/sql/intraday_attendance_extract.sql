-- builds on: extract_records
SELECT
    district_id, run_at, id, schoolid, yearid, studentid, attendance_codeid, att_mode_code, att_date,
    att_comment
FROM extract_records
WHERE is_current AND source_table = 'attendance' AND query_expression = 'yearid==29'
