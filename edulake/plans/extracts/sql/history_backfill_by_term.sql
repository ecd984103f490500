WITH codes AS (
    SELECT 'section_enrollments' AS source_table, termid FROM section_enrollments
    UNION ALL
    SELECT 'stored_grades', termid FROM stored_grades
),
ranges AS (
    SELECT 'section_enrollments' AS source_table, unnest(generate_series(2900, -2900, -100))::INT AS high
    UNION ALL
    SELECT 'stored_grades', unnest(generate_series(2800, -2800, -100))::INT
)
SELECT
    source_table,
    high - 100 AS range_low,
    high AS range_high,
    printf(if(high < 0, 'termid=gt=%d;termid=le=%d', 'termid=ge=%d;termid=lt=%d'), high - 100, high)
        AS query_expression,
    count(*) AS row_count,
    ceil(count(*) / 1000)::BIGINT AS pages
FROM codes
JOIN ranges USING (source_table)
WHERE if(high < 0, termid > high - 100 AND termid <= high, termid >= high - 100 AND termid < high)
GROUP BY source_table, high
