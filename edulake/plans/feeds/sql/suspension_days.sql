-- builds on: snapshot_records
WITH suspended AS (FROM snapshot_records WHERE feed = 'suspensions' AND student_number IS NOT NULL),
penalties AS (
    SELECT
        student_number,
        try_cast(regexp_extract(penalty ->> 'start_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS start_date,
        try_cast(regexp_extract(penalty ->> 'end_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS end_date
    FROM (SELECT student_number, unnest(json_extract(record, '$.penalties[*]')) AS penalty FROM suspended)
),
covered AS (
    SELECT DISTINCT
        student_number,
        unnest(generate_series(start_date, coalesce(end_date, start_date), INTERVAL 1 DAY))::DATE AS date
    FROM penalties
),
on_roll AS (
    SELECT DISTINCT student_number, calendardate AS date, calendardate
    FROM membership
    JOIN students ON students.id = studentid
)
SELECT
    student_number,
    count(DISTINCT id) AS suspensions,
    count(DISTINCT date) AS calendar_days,
    count(DISTINCT calendardate) AS school_days,
    min(date) AS first_day,
    max(date) AS last_day
FROM suspended
LEFT JOIN covered USING (student_number)
LEFT JOIN on_roll USING (student_number, date)
GROUP BY student_number
