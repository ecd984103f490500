-- builds on: feed_records
SELECT feed_date, pulled_at, school_name, id, student_number, code, taken_at
FROM feed_records
WHERE feed = 'daily-attendance' AND is_current AND NOT deleted AND feed_date IS NOT NULL
