-- builds on: snapshot_records
WITH incidents AS (
    SELECT *, json_extract(record, '$.actions[*]') AS actions FROM snapshot_records WHERE feed = 'incidents'
),
numbered AS (
    SELECT *, unnest(if(len(actions) = 0, [NULL], generate_series(1, len(actions))))::INT AS action_number
    FROM incidents
)
SELECT
    school_name, id AS incident_id, student_number, category,
    try_cast(regexp_extract(record ->> '$.issued.date', '^\d{4}-\d\d-\d\d$') AS DATE) AS issued_on,
    action_number,
    try_cast(regexp_extract(actions[action_number] ->> 'action_id', '^-?[0-9]+$') AS BIGINT) AS action_id,
    actions[action_number] ->> 'name' AS action_name,
    try_cast(regexp_extract(actions[action_number] ->> 'minutes', '^-?[0-9]+$') AS INT) AS action_minutes
FROM numbered
