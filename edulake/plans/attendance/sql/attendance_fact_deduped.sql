-- builds on: listed_members, coded_marks
WITH days AS (
    SELECT studentid, schoolid, date, max(grade_level) AS grade_level FROM listed_members GROUP BY ALL
),
newest AS (
    SELECT studentid, date, att_code, count(DISTINCT id) OVER student_day AS marks
    FROM coded_marks
    WINDOW student_day AS (PARTITION BY studentid, date)
    QUALIFY row_number() OVER (student_day ORDER BY synced_at DESC, id DESC, attendance_codeid DESC) = 1
)
SELECT
    studentid, schoolid, date, grade_level, coalesce(marks, 0) AS marks, att_code,
    if(att_code = 'D', 0, 1) AS enrolled,
    CASE
        WHEN coalesce(att_code, '') IN ('', 'T', 'E', 'I', 'L') THEN 1
        WHEN att_code = 'H' THEN 0.5
        ELSE 0
    END::DOUBLE AS present,
    (1 - present) * enrolled AS absent
FROM days
LEFT JOIN newest USING (studentid, date)
