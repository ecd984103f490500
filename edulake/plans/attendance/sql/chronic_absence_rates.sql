-- builds on: attendance_fact_deduped
WITH totals AS (
    SELECT schoolid, grade_level, studentid, sum(enrolled) AS enrolled, sum(absent) AS absent
    FROM attendance_fact_deduped
    GROUP BY ALL
)
SELECT
    schoolid, grade_level,
    count(*) AS students,
    count(*) FILTER (10 * absent >= enrolled) AS chronic_students,
    chronic_students / students AS chronic_rate,
    median(absent / enrolled) AS median_absence_rate
FROM totals
WHERE enrolled > 0
GROUP BY schoolid, grade_level
