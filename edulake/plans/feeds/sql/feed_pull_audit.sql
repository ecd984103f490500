-- builds on: checked_payloads
SELECT
    feed, feed_date, pulled_at,
    count(*) AS payloads,
    count(*) FILTER (NOT readable) AS bad_payloads,
    sum(if(readable, len(live), 0))::BIGINT AS live_rows,
    sum(if(readable, len(gone), 0))::BIGINT AS deleted_rows,
    CASE WHEN bad_payloads > 0 THEN 'failed' WHEN live_rows + deleted_rows = 0 THEN 'empty' ELSE 'written' END
        AS outcome,
    pulled_at IS NOT DISTINCT FROM max(if(outcome = 'written', pulled_at, NULL)) OVER attempts AS is_current,
    (timezone('America/Chicago', pulled_at)::DATE - feed_date)::INT AS days_late
FROM checked_payloads
GROUP BY feed, feed_date, pulled_at
WINDOW attempts AS (PARTITION BY feed, feed_date)
