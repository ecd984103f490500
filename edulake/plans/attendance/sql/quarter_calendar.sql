WITH quarters AS (
    SELECT DISTINCT abbreviation, firstday, lastday
    FROM terms
    WHERE yearid >= 29 AND contains(abbreviation, 'Q') AND firstday <= lastday
),
days AS (
    SELECT unnest(generate_series(min(firstday), max(lastday), INTERVAL 1 DAY))::DATE AS date FROM quarters
)
SELECT
    date,
    first(abbreviation ORDER BY firstday, abbreviation) AS quarter,
    count(DISTINCT abbreviation) AS candidates,
    week(date)::INT AS week_in_year,
    date_trunc('week', date)::DATE AS week_of_date
FROM days
LEFT JOIN quarters ON date BETWEEN firstday AND lastday
GROUP BY date
