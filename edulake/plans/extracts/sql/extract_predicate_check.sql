-- builds on: extract_records
WITH pieces AS (
    SELECT
        district_id, source_table, query_expression, run_at,
        generate_subscripts(string_split(query_expression, ';'), 1)::INT AS condition_number,
        regexp_extract(
            unnest(string_split(query_expression, ';')),
            '^(\w+)(==|=gt=|=ge=|=lt=|=le=)(.+)$',
            ['field_name', 'comparison', 'bound']
        ) AS part
    FROM extract_run_audit
    WHERE is_current AND query_expression <> ''
),
compared AS (
    SELECT
        pieces.*,
        record,
        json_extract_string(record, '/' || part.field_name) AS text,
        try_cast(regexp_extract(part.bound, '^-?[0-9]+$') AS BIGINT) AS bound_number,
        try_cast(regexp_extract(part.bound, '^\d{4}-\d\d-\d\d$') AS DATE) AS bound_day,
        bound_number IS NOT NULL OR bound_day IS NOT NULL AS valid,
        coalesce(
            try_cast(regexp_extract(text, '^-?[0-9]+$') AS BIGINT)::HUGEINT - bound_number,
            try_cast(regexp_extract(text, '^\d{4}-\d\d-\d\d$') AS DATE) - bound_day
        ) AS excess,
        CASE part.comparison
            WHEN '==' THEN excess = 0
            WHEN '=gt=' THEN excess > 0
            WHEN '=ge=' THEN excess >= 0
            WHEN '=lt=' THEN excess < 0
            WHEN '=le=' THEN excess <= 0
        END AS passes
    FROM pieces
    LEFT JOIN extract_records USING (district_id, source_table, query_expression, run_at)
)
SELECT
    district_id, source_table, query_expression, condition_number,
    if(valid, part.field_name, NULL) AS field_name,
    if(valid, part.comparison, NULL) AS comparison,
    if(valid, part.bound, NULL) AS bound,
    if(valid, count(record) FILTER (passes), NULL) AS records_passing,
    if(valid, count(record) FILTER (NOT passes), NULL) AS records_failing,
    if(valid, count(record) FILTER (passes IS NULL), NULL) AS records_unreadable
FROM compared
GROUP BY district_id, source_table, query_expression, condition_number, part, valid
