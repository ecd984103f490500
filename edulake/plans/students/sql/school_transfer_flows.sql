WITH stays AS (
    SELECT studentid, schoolid, min(calendardate) AS first_day, max(calendardate) AS last_day
    FROM membership
    WHERE yearid >= 29 AND calendardate <= DATE '2020-01-31'
    GROUP BY ALL
),
moves AS (
    SELECT
        schoolid AS from_schoolid,
        lead(schoolid) OVER in_order AS to_schoolid,
        lead(first_day) OVER in_order - last_day AS gap
    FROM stays
    WINDOW in_order AS (PARTITION BY studentid ORDER BY first_day, schoolid)
)
SELECT
    from_schoolid, to_schoolid,
    count(*) AS transfers, count(*) FILTER (gap <= 0) AS overlapping, avg(gap) AS mean_gap_days
FROM moves
WHERE to_schoolid IS NOT NULL
GROUP BY ALL
