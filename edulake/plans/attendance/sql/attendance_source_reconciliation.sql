-- builds on: attendance_fact, master_attendance_weekly_refresh
WITH reported AS (
    SELECT
        student_number,
        feed_date AS date,
        min(CASE
            WHEN coalesce(code, '') IN ('', 'P', 'T', 'E', 'I', 'L') THEN 1
            WHEN code = 'H' THEN 0.5
            ELSE 0
        END)::DOUBLE AS feed_present
    FROM master_attendance_weekly_refresh
    WHERE student_number IS NOT NULL AND feed_date <= DATE '2020-01-31'
    GROUP BY ALL
),
recorded AS (SELECT student_number, date, min(present) AS warehouse_present FROM attendance_fact GROUP BY ALL)
SELECT *, if(warehouse_present IS NULL, 'not_enrolled', 'differs') AS finding
FROM reported
LEFT JOIN recorded USING (student_number, date)
WHERE feed_present IS DISTINCT FROM warehouse_present
