-- builds on: checked_payloads
SELECT
    feed, feed_date, school_name, pulled_at,
    count(*) AS payloads, sum(len(live))::BIGINT AS live_rows, sum(len(gone))::BIGINT AS deleted_rows
FROM checked_payloads
WHERE readable AND len(live || gone) > 0
GROUP BY feed, feed_date, school_name, pulled_at
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY feed, feed_date, school_name)
