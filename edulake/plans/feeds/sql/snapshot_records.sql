-- builds on: feed_records
SELECT * FROM feed_records WHERE is_current AND feed_date IS NULL AND NOT deleted
