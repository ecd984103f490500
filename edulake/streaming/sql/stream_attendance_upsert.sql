SELECT
    id, attendance_codeid, schoolid, yearid, studentid, att_date, att_mode_code, synced_at,
    min(synced_at) OVER (PARTITION BY id) AS first_synced_at
FROM attendance
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY synced_at DESC, attendance_codeid DESC, schoolid DESC, yearid DESC, studentid DESC,
        att_date DESC, att_mode_code DESC
)
