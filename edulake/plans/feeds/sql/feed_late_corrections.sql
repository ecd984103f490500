-- builds on: master_attendance_catch_up, master_attendance_weekly_refresh
WITH loaded AS (
    SELECT feed_date, id, max(code) AS old_code FROM master_attendance_catch_up GROUP BY ALL
),
refreshed AS (
    SELECT feed_date, id, max(code) AS new_code FROM master_attendance_weekly_refresh GROUP BY ALL
)
SELECT
    feed_date,
    id,
    CASE
        WHEN loaded.id IS NULL THEN 'added'
        WHEN refreshed.id IS NULL THEN 'removed'
        WHEN old_code IS DISTINCT FROM new_code THEN 'recoded'
    END AS change_type,
    old_code,
    new_code
FROM loaded
FULL JOIN refreshed USING (feed_date, id)
WHERE id IS NOT NULL AND change_type IS NOT NULL
