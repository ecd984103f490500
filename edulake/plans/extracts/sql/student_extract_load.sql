-- builds on: extract_records
SELECT DISTINCT
    district_id, id, student_number, lastfirst, home_room, enroll_status, grade_level, schoolid, dob
FROM extract_records
WHERE is_current AND source_table = 'students' AND id IS NOT NULL
    AND (student_number IS NOT NULL OR coalesce(record ->> 'student_number', '') = '')
    AND (enroll_status IS NOT NULL OR coalesce(record ->> 'enroll_status', '') = '')
    AND (grade_level IS NOT NULL OR coalesce(record ->> 'grade_level', '') = '')
    AND (schoolid IS NOT NULL OR coalesce(record ->> 'schoolid', '') = '')
    AND (dob IS NOT NULL OR coalesce(record ->> 'dob', '') = '')
