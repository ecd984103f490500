-- builds on: checked_pages
SELECT
    district_id, source_table, query_expression, run_at, row_count, pages_expected,
    count(*) FILTER (good) AS pages_good,
    coalesce(sum(len(records)) FILTER (good), 0)::BIGINT AS records_received,
    pages_good IS NOT DISTINCT FROM pages_expected AS complete,
    complete AND run_at = max(if(complete, run_at, NULL)) OVER attempts AS is_current
FROM checked_pages
GROUP BY district_id, source_table, query_expression, run_at, row_count, pages_expected
WINDOW attempts AS (PARTITION BY district_id, source_table, query_expression)
