WITH members AS (FROM membership WHERE yearid >= 29),
marks AS (
    SELECT a.*, c.id AS code_id, c.att_code
    FROM attendance a
    LEFT JOIN attendance_code c
        ON c.id = a.attendance_codeid AND c.yearid = a.yearid AND c.schoolid = a.schoolid
    WHERE a.yearid >= 29 AND a.att_mode_code = 'ATT_ModeDaily'
),
failures (check_name, schoolid) AS (
    SELECT 'unknown_school', schoolid FROM members ANTI JOIN schools USING (schoolid)
    UNION ALL
    SELECT 'unknown_student', schoolid FROM members ANTI JOIN students s ON s.id = studentid
    UNION ALL
    SELECT 'repeated_membership', schoolid FROM members
    QUALIFY row_number() OVER (PARTITION BY studentid, schoolid, calendardate) > 1
    UNION ALL
    SELECT 'unmatched_code', schoolid FROM marks WHERE code_id IS NULL
    UNION ALL
    SELECT 'unknown_code', schoolid FROM marks
    WHERE att_code NOT IN ('', 'true', 'A', 'S', 'H', 'T', 'E', 'I', 'L', 'D')
    UNION ALL
    SELECT 'no_membership', schoolid FROM marks
    ANTI JOIN members m ON m.studentid = marks.studentid AND m.calendardate = marks.att_date
)
SELECT check_name, schoolid, count(*) AS row_count FROM failures GROUP BY ALL
