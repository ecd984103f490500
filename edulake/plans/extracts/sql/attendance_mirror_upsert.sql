-- builds on: stream_attendance_upsert, intraday_attendance_extract
WITH stored AS (
    SELECT id, attendance_codeid, schoolid, yearid, studentid, att_date, att_mode_code FROM stream_attendance_upsert
),
arrived AS (
    SELECT id, attendance_codeid, schoolid, yearid, studentid, att_date, att_mode_code
    FROM intraday_attendance_extract
    WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY run_at DESC, attendance_codeid DESC, schoolid DESC, yearid DESC, studentid DESC,
            att_date DESC, att_mode_code DESC
    )
)
SELECT
    arrived.*,
    CASE
        WHEN stored.id IS NULL THEN 'inserted'
        WHEN stored IS DISTINCT FROM arrived THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM arrived
LEFT JOIN stored ON stored.id = arrived.id
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN arrived USING (id)
