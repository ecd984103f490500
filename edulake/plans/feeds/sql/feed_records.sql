-- builds on: feed_pull_audit
WITH delivered AS (
    SELECT
        p.feed, p.feed_date, p.pulled_at, school_name, payload_id, reports_deletions, outcome, is_current,
        len(live) AS live_records,
        generate_subscripts(live || gone, 1) AS position,
        unnest(live || gone) AS record
    FROM checked_payloads p
    JOIN feed_pull_audit a
        ON a.feed = p.feed AND a.feed_date IS NOT DISTINCT FROM p.feed_date AND a.pulled_at = p.pulled_at
    WHERE readable
)
SELECT
    *,
    position > live_records AS deleted,
    try_cast(regexp_extract(record ->> 'id', '^-?[0-9]+$') AS BIGINT) AS id,
    try_cast(regexp_extract(record ->> 'student_number', '^-?[0-9]+$') AS BIGINT) AS student_number,
    try_cast(regexp_extract(record ->> 'staff_id', '^-?[0-9]+$') AS BIGINT) AS staff_id,
    try_cast(regexp_extract(record ->> 'referral_id', '^-?[0-9]+$') AS BIGINT) AS referral_id,
    try_cast(regexp_extract(record ->> 'incident_id', '^-?[0-9]+$') AS BIGINT) AS incident_id,
    try_cast(regexp_extract(record ->> 'points', '^-?[0-9]+$') AS INT) AS points,
    try_cast(regexp_extract(record ->> 'excused', '^(true|false)$') AS BOOLEAN) AS excused,
    try_cast(regexp_extract(record ->> 'recorded_at', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$') AS TIMESTAMPTZ)
        AS recorded_at,
    try_cast(regexp_extract(record ->> 'taken_at', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$') AS TIMESTAMPTZ)
        AS taken_at,
    record ->> 'behavior' AS behavior,
    record ->> 'notes' AS notes,
    record ->> 'code' AS code,
    record ->> 'period' AS period,
    record ->> 'section_name' AS section_name,
    record ->> 'reason' AS reason,
    record ->> 'category' AS category
FROM delivered
