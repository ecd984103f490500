-- builds on: attendance_fact
WITH rooms AS (
    SELECT
        school_abbrev, date_trunc('week', date)::DATE AS week_of_date, grade_level, home_room,
        sum(enrolled)::BIGINT AS enrolled, sum(present) AS present
    FROM attendance_fact
    WHERE school_abbrev IS NOT NULL AND grade_level IS NOT NULL AND home_room IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    100 * present / enrolled AS weekly_ada,
    (rank() OVER (PARTITION BY school_abbrev, week_of_date ORDER BY weekly_ada DESC))::INT AS place
FROM rooms
WHERE enrolled > 0
QUALIFY place <= 3
