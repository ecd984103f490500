-- builds on: feed_records
WITH first_pulls AS (
    SELECT feed, feed_date, min(pulled_at) AS pulled_at
    FROM feed_pull_audit
    WHERE outcome = 'written'
    GROUP BY ALL
)
SELECT feed_date, pulled_at, school_name, id, student_number, code, excused
FROM feed_records
JOIN first_pulls USING (feed, feed_date, pulled_at)
WHERE feed = 'master-attendance' AND NOT deleted AND feed_date BETWEEN DATE '2019-08-19' AND DATE '2020-02-02'
