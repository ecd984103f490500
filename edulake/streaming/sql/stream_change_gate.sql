-- builds on: change_gate_decisions
SELECT
    district_id, table_id,
    count(*) AS polls,
    count(*) FILTER (changed) AS changes,
    last(last_modified_time ORDER BY polled_at, poll_id) AS last_modified_time,
    max(polled_at) AS last_polled_at,
    max(polled_at) FILTER (changed) AS last_changed_at
FROM change_gate_decisions
WHERE last_modified_time IS NOT NULL
GROUP BY ALL
