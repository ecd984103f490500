-- builds on: attendance_fact_deduped
WITH days AS (
    SELECT
        *,
        max(date) OVER stay AS final_day,
        row_number() OVER (stay ORDER BY date)
            - row_number() OVER (PARTITION BY studentid, schoolid, absent ORDER BY date) AS streak
    FROM attendance_fact_deduped
    WHERE enrolled = 1
    WINDOW stay AS (PARTITION BY studentid, schoolid)
)
SELECT
    studentid, schoolid, min(date) AS first_day, max(date) AS last_day, count(*) AS school_days,
    max(date) = final_day AS ongoing
FROM days
WHERE absent = 1
GROUP BY studentid, schoolid, final_day, streak
HAVING count(*) >= 3
