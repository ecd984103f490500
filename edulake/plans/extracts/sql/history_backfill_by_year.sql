WITH found (key_column, query_expression) AS (
    SELECT 'yearid', printf('yearid=ge=%d;yearid=lt=%d', high - 1, high)
    FROM attendance
    JOIN generate_series(0, 29) ranges (high) ON yearid = high - 1
    UNION ALL
    SELECT 'att_date', printf('att_date=ge=%d-07-01;att_date=lt=%d-07-01', high - 1, high)
    FROM attendance
    JOIN generate_series(2000, 2019) ranges (high)
        ON att_date >= make_date(high - 1, 7, 1) AND att_date < make_date(high, 7, 1)
)
SELECT *, count(*) AS row_count, ceil(count(*) / 1000)::BIGINT AS pages FROM found GROUP BY ALL
