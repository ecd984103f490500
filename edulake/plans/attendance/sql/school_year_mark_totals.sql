WITH marks AS (
    SELECT studentid, yearid AS filed_under, year(att_date - INTERVAL 6 MONTH)::INT AS first_year
    FROM attendance
    WHERE att_date IS NOT NULL
)
SELECT
    first_year,
    first_year + 1 AS second_year,
    printf('%d-%d', first_year, first_year + 1) AS long_label,
    printf('%02d-%02d', first_year % 100, (first_year + 1) % 100) AS short_label,
    first_year - 1990 AS yearid,
    100 * (first_year - 1990) AS termid,
    count(*) AS marks,
    count(DISTINCT studentid) AS students,
    count(*) FILTER (filed_under IS DISTINCT FROM first_year - 1990) AS misfiled_marks
FROM marks
GROUP BY first_year
