WITH replies AS (
    SELECT DISTINCT * EXCLUDE (body), if(status_code = 200 AND json_valid(body), body, NULL) AS reply
    FROM extract_pages
),
parsed AS (
    SELECT
        * EXCLUDE (reply),
        try_cast(regexp_extract(reply ->> 'count', '^[0-9]+$') AS BIGINT) AS announced,
        CASE WHEN json_type(reply, 'record') = 'ARRAY'
            THEN [json_extract(item, '/tables/' || source_table) FOR item IN json_extract(reply, '$.record[*]')]
        END AS records
    FROM replies
)
SELECT
    *,
    max(announced) FILTER (page_number = 0) OVER run AS row_count,
    ceil(row_count / 1000)::BIGINT AS pages_expected,
    page_number BETWEEN 1 AND pages_expected
        AND len([item FOR item IN records IF json_type(item) = 'OBJECT']) = len(records) AS good
FROM parsed
WINDOW run AS (PARTITION BY district_id, source_table, query_expression, run_at)
