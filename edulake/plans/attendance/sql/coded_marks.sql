SELECT
    a.id, a.studentid, a.att_date AS date, a.attendance_codeid, a.synced_at,
    if(c.att_code = 'true', 'T', c.att_code) AS att_code
FROM attendance a
JOIN attendance_code c ON c.id = a.attendance_codeid AND c.yearid = a.yearid AND c.schoolid = a.schoolid
WHERE a.yearid >= 29 AND a.att_mode_code = 'ATT_ModeDaily'
