-- builds on: attendance_fact_deduped
WITH days AS (
    SELECT *, if(count(*) OVER stretch = 20, 100 * sum(present) OVER stretch / 20, NULL) AS rate
    FROM attendance_fact_deduped
    WHERE enrolled = 1
    WINDOW stretch AS (PARTITION BY studentid, schoolid ORDER BY date ROWS 19 PRECEDING)
)
SELECT
    studentid, schoolid,
    count(*) AS school_days,
    100 * sum(present) / count(*) AS ada,
    last(rate ORDER BY date) AS recent_ada,
    min(rate) AS lowest_ada,
    first(date ORDER BY rate, date) FILTER (rate IS NOT NULL) AS lowest_end_date
FROM days
GROUP BY ALL
