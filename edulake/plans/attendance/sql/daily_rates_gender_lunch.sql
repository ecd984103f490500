-- builds on: attendance_fact, quarter_calendar
WITH totals AS (
    SELECT
        date, school_abbrev, gender, lunchstatus,
        sum(enrolled)::BIGINT AS enrolled, sum(present) AS present, sum(absent) AS absent
    FROM attendance_fact
    JOIN students ON students.id = studentid
    WHERE school_abbrev IS NOT NULL AND gender IS NOT NULL AND lunchstatus IS NOT NULL
    GROUP BY ALL
)
SELECT
    totals.*,
    absent / nullif(enrolled, 0) AS pct_absent,
    present / nullif(enrolled, 0) AS pct_present,
    coalesce(pct_present >= 0.95, false) AS pct_present_gte95,
    coalesce(pct_present >= 0.96, false) AS pct_present_gte96,
    coalesce(pct_present >= 0.97, false) AS pct_present_gte97,
    coalesce(pct_present >= 0.98, false) AS pct_present_gte98,
    week(date)::INT AS week_in_year,
    date_trunc('week', date)::DATE AS week_of_date,
    (1 + (week_of_date - min(week_of_date) OVER (PARTITION BY school_abbrev)) // 7)::INT AS week_in_sy,
    strftime(week_of_date, '%b %d') AS week_of_date_short_label,
    quarter
FROM totals
LEFT JOIN (SELECT date, quarter FROM quarter_calendar) USING (date)
