-- builds on: listed_members, coded_marks
SELECT
    studentid, s.student_number, s.lastfirst, m.grade_level, m.schoolid, school_name, school_abbrev,
    s.home_room, date, att_code,
    if(att_code = 'D', 0, 1) AS enrolled,
    CASE
        WHEN coalesce(att_code, '') IN ('', 'T', 'E', 'I', 'L') THEN 1
        WHEN att_code = 'H' THEN 0.5
        ELSE 0
    END::DOUBLE AS present,
    (1 - present) * enrolled AS absent
FROM listed_members m
LEFT JOIN coded_marks USING (studentid, date)
LEFT JOIN students s ON s.id = m.studentid
