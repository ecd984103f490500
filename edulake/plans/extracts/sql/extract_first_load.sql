WITH configured AS (
    SELECT 'membership' AS source_table, 'yearid==29' AS query_expression, count(*) AS row_count
    FROM membership WHERE yearid = 29
    UNION ALL
    SELECT 'attendance', 'att_date=ge=2020-01-06', count(*) FROM attendance WHERE att_date >= '2020-01-06'
    UNION ALL
    SELECT 'stored_grades', 'termid=ge=2901;termid=lt=3000', count(*)
    FROM stored_grades WHERE termid >= 2901 AND termid < 3000
    UNION ALL
    SELECT 'section_enrollments', 'dateenrolled=ge=2019-08-01', count(*)
    FROM section_enrollments WHERE dateenrolled >= '2019-08-01'
    UNION ALL
    SELECT 'section_enrollments', 'termid=ge=2900;termid=lt=3000', count(*)
    FROM section_enrollments WHERE termid >= 2900 AND termid < 3000
),
history AS (
    SELECT 'membership' AS source_table, printf('yearid=ge=%d;yearid=lt=%d', yearid, yearid + 1) AS query_expression
    FROM membership WHERE yearid BETWEEN -1 AND 28
    UNION ALL
    SELECT 'attendance', printf('att_date=ge=%d-01-06;att_date=lt=%d-01-06', high - 1, high)
    FROM attendance JOIN generate_series(2001, 2020) AS years(high)
        ON att_date >= make_date(high - 1, 1, 6) AND att_date < make_date(high, 1, 6)
    UNION ALL
    SELECT 'section_enrollments', printf('dateenrolled=ge=%d-08-01;dateenrolled=lt=%d-08-01', high - 1, high)
    FROM section_enrollments JOIN generate_series(2000, 2019) AS years(high)
        ON dateenrolled >= make_date(high - 1, 8, 1) AND dateenrolled < make_date(high, 8, 1)
    UNION ALL
    SELECT
        'stored_grades',
        printf(if(high < 0, 'termid=gt=%d;termid=le=%d', 'termid=ge=%d;termid=lt=%d'), high - 100, high)
    FROM stored_grades JOIN generate_series(2901, -2901, -100) AS steps(high)
        ON if(high < 0, termid > high - 100 AND termid <= high, termid >= high - 100 AND termid < high)
),
landed AS (
    SELECT source_table, query_expression, false AS is_backfill, row_count FROM configured
    UNION ALL
    SELECT source_table, query_expression, true, count(*) FROM history GROUP BY source_table, query_expression
)
SELECT *, ceil(row_count / 1000)::BIGINT AS pages FROM landed
