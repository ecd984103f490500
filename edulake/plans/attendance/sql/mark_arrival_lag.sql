WITH lags AS (
    SELECT schoolid, (timezone('America/Chicago', max(synced_at))::DATE - att_date)::INT AS days
    FROM attendance
    WHERE yearid >= 29 AND att_mode_code = 'ATT_ModeDaily' AND att_date <= DATE '2020-01-31'
    GROUP BY schoolid, id, att_date
)
SELECT
    schoolid,
    count(*) AS marks,
    count(*) FILTER (days < 0) AS in_advance,
    count(*) FILTER (days > 1) AS after_next_day,
    count(*) FILTER (days > 7) AS after_a_week,
    quantile_cont(days, 0.99) AS lag_days_p99,
    max(days) AS lag_days_max
FROM lags
GROUP BY schoolid
