-- builds on: feed_pull_audit
WITH due AS (
    SELECT feed, unnest(generate_series(DATE '2019-08-19', DATE '2020-02-02', INTERVAL 1 DAY))::DATE AS feed_date
    FROM unnest(['behavior', 'daily-attendance', 'master-attendance', 'class-attendance']) feeds (feed)
)
SELECT
    feed, feed_date,
    if(count(pulled_at) > 0, 'failed', 'never_pulled') AS reason,
    count(pulled_at) AS failed_pulls,
    max(pulled_at) AS last_attempt_at
FROM due
LEFT JOIN (FROM feed_pull_audit WHERE pulled_at <= TIMESTAMPTZ '2020-02-04 03:00:00Z') USING (feed, feed_date)
GROUP BY feed, feed_date
HAVING count(*) FILTER (outcome IN ('written', 'empty')) = 0
