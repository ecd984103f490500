-- builds on: feed_records
WITH counted AS (
    SELECT feed, pulled_at, record, count(*) OVER (PARTITION BY feed) AS feed_size
    FROM feed_records
    WHERE NOT deleted
),
fields AS (
    SELECT *, unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS kind FROM counted
)
SELECT
    feed,
    field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS records,
    count(*) / max(feed_size) AS record_share,
    min(pulled_at) AS first_seen,
    max(pulled_at) AS last_seen
FROM fields
GROUP BY ALL
