SELECT
    poll_id, district_id, table_id, polled_at, last_modified_time,
    coalesce(last_value(last_modified_time IGNORE NULLS) OVER earlier, 0) AS saved_before,
    coalesce(last_modified_time <> saved_before, false) AS changed,
    changed AND last_modified_time < saved_before AS went_backwards
FROM (SELECT DISTINCT * FROM table_polls)
WINDOW earlier AS (
    PARTITION BY district_id, table_id ORDER BY polled_at, poll_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
