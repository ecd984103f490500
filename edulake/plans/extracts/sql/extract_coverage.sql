-- builds on: extract_run_audit
WITH due AS (
    SELECT name, district_id, split_part(name, ' ', 1) AS source_table, split_part(name, ' ', 2) AS query_expression
    FROM (
        SELECT district_id, unnest([
            'attendance_code', 'bell_schedule', 'calendar_day', 'courses', 'cycle_day',
            'districtteachercategory', 'fte', 'gradecalculationtype', 'period', 'prefs', 'reenrollments',
            'relationship', 'schools', 'schoolstaff', 'sections', 'students',
            'spenrollments enter_date=ge=2019-07-01',
            'teachercategory', 'terms', 'users', 'cc termid=ge=2900;termid=lt=3000',
            'cc termid=gt=-3000;termid=le=-2900', 'storedgrades termid=ge=2800;termid=lt=2900',
            'attendance yearid==29'
        ]) AS name
        FROM (SELECT DISTINCT district_id FROM extract_pages)
    )
)
SELECT
    district_id, source_table, query_expression,
    count(name) > 0 AS is_scheduled,
    count(run_at) AS runs,
    max(run_at) AS last_run_at,
    max(run_at) FILTER (is_current) AS last_complete_at,
    CASE
        WHEN runs = 0 THEN 'never_run'
        WHEN last(complete ORDER BY run_at)
            THEN if(last_run_at < TIMESTAMPTZ '2020-02-02 03:00:00Z', 'overdue', 'current')
        WHEN bool_or(complete) THEN 'stale'
        ELSE 'failing'
    END AS status
FROM due
FULL JOIN extract_run_audit USING (district_id, source_table, query_expression)
GROUP BY district_id, source_table, query_expression
