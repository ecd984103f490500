-- builds on: attendance_fact_deduped, suspension_days, student_grade_review
WITH absences AS (
    SELECT studentid AS id, sum(absent) AS absent, nullif(sum(enrolled), 0) AS enrolled
    FROM attendance_fact_deduped
    GROUP BY ALL
),
grades AS (SELECT studentid AS id, sum(failing)::BIGINT AS failing FROM student_grade_review GROUP BY ALL)
SELECT
    id AS studentid, student_number, schoolid,
    absent / enrolled AS absence_rate,
    coalesce(suspensions, 0) AS suspensions,
    coalesce(failing, 0) AS failing_grades,
    if(10 * absent >= enrolled, 1, 0) + if(suspensions > 0, 1, 0) + if(failing > 0, 1, 0) AS warning_signs
FROM students
LEFT JOIN absences USING (id)
LEFT JOIN grades USING (id)
LEFT JOIN suspension_days USING (student_number)
WHERE enroll_status = 0
