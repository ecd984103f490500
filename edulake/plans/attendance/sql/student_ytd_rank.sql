-- builds on: attendance_fact
WITH totals AS (
    SELECT
        student_number, f.lastfirst, f.grade_level, school_abbrev,
        sum(enrolled)::BIGINT AS enrolled, sum(present) AS present, sum(absent) AS absent
    FROM attendance_fact f
    JOIN students USING (student_number)
    WHERE enroll_status = 0
        AND f.lastfirst IS NOT NULL AND f.grade_level IS NOT NULL AND school_abbrev IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    100 * present / nullif(enrolled, 0) AS ada,
    CASE WHEN ada IS NOT NULL
        THEN dense_rank() OVER (PARTITION BY school_abbrev, grade_level ORDER BY ada NULLS LAST)
    END::INT AS ada_rank
FROM totals
