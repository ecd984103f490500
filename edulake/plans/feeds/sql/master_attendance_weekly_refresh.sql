-- builds on: feed_records
SELECT feed_date, pulled_at, school_name, id, student_number, code, excused
FROM feed_records
WHERE feed = 'master-attendance' AND is_current AND NOT deleted
    AND feed_date BETWEEN DATE '2019-08-19' AND DATE '2020-02-02'
