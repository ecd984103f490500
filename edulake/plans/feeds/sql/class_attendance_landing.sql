-- builds on: feed_records
SELECT feed_date, pulled_at, school_name, id, student_number, period, section_name, code
FROM feed_records
WHERE feed = 'class-attendance' AND is_current AND NOT deleted AND feed_date IS NOT NULL
