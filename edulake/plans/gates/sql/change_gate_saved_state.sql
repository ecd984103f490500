WITH RECURSIVE readings AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY district_id, table_id ORDER BY polled_at, poll_id) AS step
    FROM (SELECT DISTINCT * FROM table_polls WHERE last_modified_time IS NOT NULL)
),
walk (district_id, table_id, step, saved_value, refreshes, failed_attempts, last_refresh_at, reading) AS (
    SELECT DISTINCT
        district_id, table_id, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT, NULL::TIMESTAMPTZ, 0::BIGINT
    FROM table_polls
    UNION ALL
    SELECT
        r.district_id, r.table_id, r.step,
        if(service_up, last_modified_time, saved_value),
        refreshes + if(last_modified_time <> saved_value AND service_up, 1, 0),
        failed_attempts + if(last_modified_time <> saved_value AND service_up IS NOT TRUE, 1, 0),
        if(last_modified_time <> saved_value AND service_up, polled_at, last_refresh_at),
        last_modified_time
    FROM walk
    JOIN readings r ON r.district_id = walk.district_id AND r.table_id = walk.table_id AND r.step = walk.step + 1
)
SELECT * EXCLUDE (step, reading), reading <> saved_value AS pending
FROM walk
QUALIFY step = max(step) OVER (PARTITION BY district_id, table_id)
