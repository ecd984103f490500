-- builds on: extract_records
WITH expected AS (
    SELECT DISTINCT stay.studentid, stay.schoolid, school_day.date_value AS date
    FROM (FROM extract_records WHERE is_current AND source_table = 'reenrollments') stay
    JOIN (FROM extract_records WHERE is_current AND source_table = 'calendar_day') school_day USING (schoolid)
    WHERE stay.studentid IS NOT NULL AND school_day.insession = 1
        AND school_day.date_value >= stay.entrydate
        AND (stay.exitdate IS NULL OR school_day.date_value < stay.exitdate)
),
listed AS (SELECT studentid, schoolid, calendardate AS date FROM membership)
FROM (
    SELECT *, 'missing' AS finding FROM (FROM expected EXCEPT FROM listed)
    UNION ALL
    SELECT *, 'unexpected' FROM (FROM listed EXCEPT FROM expected)
)
WHERE date BETWEEN DATE '2019-07-01' AND DATE '2020-01-31'
