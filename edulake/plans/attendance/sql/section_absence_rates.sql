WITH days AS (
    SELECT DISTINCT studentid, schoolid, calendardate FROM membership WHERE calendardate <= DATE '2020-01-31'
),
missed AS (
    SELECT DISTINCT a.ccid, a.att_date
    FROM attendance a
    JOIN attendance_code c ON c.id = a.attendance_codeid AND c.yearid = a.yearid AND c.schoolid = a.schoolid
    WHERE a.att_mode_code = 'ATT_ModeMeeting' AND c.presence_status_cd = 'Absent'
)
SELECT
    sectionid,
    count(DISTINCT seat.id) AS seats,
    count(calendardate) AS seat_days,
    count(att_date) AS missed_days,
    missed_days / nullif(seat_days, 0) AS absence_rate
FROM section_enrollments seat
LEFT JOIN days
    ON days.studentid = seat.studentid AND days.schoolid = seat.schoolid
    AND calendardate >= dateenrolled AND calendardate < coalesce(dateleft, DATE 'infinity')
LEFT JOIN missed ON ccid = seat.id AND att_date = calendardate
WHERE sectionid IS NOT NULL AND abs(termid::BIGINT) BETWEEN 2900 AND 2999
GROUP BY sectionid
