-- builds on: extract_run_audit
SELECT
    district_id, source_table, query_expression, run_at, row_count, pages_expected AS pages, records_received
FROM extract_run_audit
WHERE complete
