-- builds on: feed_records
SELECT id, feed_date, pulled_at, school_name, student_number, behavior, points, recorded_at
FROM feed_records
WHERE feed = 'behavior' AND outcome = 'written' AND id IS NOT NULL
QUALIFY NOT deleted
    AND row_number() OVER (PARTITION BY id ORDER BY (pulled_at, deleted, payload_id, position) DESC) = 1
