SELECT studentid, schoolid, calendardate AS date, grade_level, school_name, school_abbrev
FROM membership
JOIN schools USING (schoolid)
WHERE yearid >= 29 AND calendardate <= DATE '2020-01-31'
