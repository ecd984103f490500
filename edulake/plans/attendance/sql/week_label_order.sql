-- builds on: daily_rates_school
SELECT
    week_of_date_short_label,
    min(week_in_sy) AS first_week_in_sy,
    min(week_of_date) AS first_week_of_date,
    count(DISTINCT school_abbrev) AS schools,
    (row_number() OVER (ORDER BY first_week_in_sy, first_week_of_date))::INT AS label_order
FROM daily_rates_school
GROUP BY week_of_date_short_label
