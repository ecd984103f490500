SELECT
    'students' AS table_name,
    'id,student_number,lastfirst,home_room,enroll_status' AS column_names,
    count(*) AS row_count,
    5 * count(*) - count(id) - count(student_number) - count(lastfirst)
        - count(home_room) - count(enroll_status) AS null_values
FROM students
UNION ALL
SELECT
    'attendance' AS table_name,
    'schoolid,studentid,date,attendance_codeid,yearid' AS column_names,
    count(*) AS row_count,
    5 * count(*) - count(schoolid) - count(studentid) - count(att_date)
        - count(attendance_codeid) - count(yearid) AS null_values
FROM attendance
WHERE yearid >= 29 AND att_mode_code = 'ATT_ModeDaily'
UNION ALL
SELECT
    'att_code' AS table_name,
    'id,yearid,schoolid,att_code,presence_status_cd' AS column_names,
    count(*) AS row_count,
    5 * count(*) - count(id) - count(yearid) - count(schoolid)
        - count(att_code) - count(presence_status_cd) AS null_values
FROM attendance_code
WHERE yearid >= 29
UNION ALL
SELECT
    'membership' AS table_name,
    'studentid,schoolid,date,enrolled,grade_level,attendance' AS column_names,
    count(*) AS row_count,
    6 * count(*) - count(studentid) - count(schoolid) - count(calendardate)
        - count(studentmembership) - count(grade_level) - count(att_calccntpresentabsent) AS null_values
FROM membership
WHERE yearid >= 29
UNION ALL
SELECT
    'terms' AS table_name,
    'abbreviation,yearid,name,firstday,lastday' AS column_names,
    count(*) AS row_count,
    5 * count(*) - count(abbreviation) - count(yearid) - count(term_name)
        - count(firstday) - count(lastday) AS null_values
FROM terms
WHERE yearid >= 29
