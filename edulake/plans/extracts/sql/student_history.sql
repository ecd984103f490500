-- builds on: extract_records
WITH runs AS (
    SELECT
        district_id, source_table, query_expression, run_at,
        row_number() OVER district AS run_number, lead(run_at) OVER district AS next_run_at
    FROM extract_run_audit
    WHERE complete AND source_table = 'students' AND query_expression = ''
    WINDOW district AS (PARTITION BY district_id ORDER BY run_at)
),
seen AS (
    SELECT district_id, id, schoolid, grade_level, enroll_status, home_room, run_at, run_number, next_run_at
    FROM extract_records
    JOIN runs USING (district_id, source_table, query_expression, run_at)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY district_id, run_at, id ORDER BY page_number DESC, position DESC) = 1
),
stretches AS (
    SELECT *, run_number - row_number() OVER same_state AS stretch
    FROM seen
    WINDOW same_state AS (
        PARTITION BY district_id, id, schoolid, grade_level, enroll_status, home_room ORDER BY run_at
    )
)
SELECT
    district_id, id, min(run_at) AS valid_from, last(next_run_at ORDER BY run_at) AS valid_to,
    schoolid, grade_level, enroll_status, home_room
FROM stretches
GROUP BY district_id, id, schoolid, grade_level, enroll_status, home_room, stretch
