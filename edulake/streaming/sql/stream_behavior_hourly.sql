-- builds on: feed_records
SELECT
    school_name,
    date_trunc('hour', recorded_at) AS hour_start,
    count(DISTINCT id) AS records,
    count(DISTINCT id) FILTER (points < 0) AS negative_records,
    count(DISTINCT student_number) AS students
FROM feed_records
WHERE feed = 'behavior' AND NOT deleted AND id IS NOT NULL AND recorded_at IS NOT NULL
GROUP BY ALL
