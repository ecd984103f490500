-- builds on: feed_records
SELECT
    feed_date, pulled_at, if(deleted, NULL, school_name) AS school_name, id, student_number, staff_id,
    behavior, points, recorded_at, notes, if(reports_deletions, deleted::INT, NULL) AS is_deleted
FROM feed_records
WHERE feed = 'behavior' AND is_current AND feed_date IS NOT NULL
