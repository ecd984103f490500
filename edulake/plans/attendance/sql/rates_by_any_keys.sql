-- builds on: daily_rates_gender_lunch
SELECT
    *,
    sum(present) OVER in_year AS ytd_present,
    (sum(enrolled) OVER in_year)::BIGINT AS ytd_enrolled,
    100 * ytd_present / nullif(ytd_enrolled, 0) AS ytd_ada,
    if(quarter IS NULL, NULL, sum(present) OVER in_quarter) AS cum_quarterly_present,
    if(quarter IS NULL, NULL, sum(enrolled) OVER in_quarter)::BIGINT AS cum_quarterly_enrolled,
    ytd_ada AS quarterly_ada,
    sum(present) OVER in_week AS cum_weekly_present,
    (sum(enrolled) OVER in_week)::BIGINT AS cum_weekly_enrolled,
    ytd_ada AS weekly_ada,
    100 * cum_quarterly_present / nullif(cum_quarterly_enrolled, 0) AS quarterly_ada_fixed,
    100 * cum_weekly_present / nullif(cum_weekly_enrolled, 0) AS weekly_ada_fixed
FROM daily_rates_gender_lunch
WINDOW
    in_year AS (PARTITION BY school_abbrev, gender, lunchstatus ORDER BY date),
    in_quarter AS (PARTITION BY school_abbrev, gender, lunchstatus, quarter ORDER BY date),
    in_week AS (PARTITION BY school_abbrev, gender, lunchstatus, week_of_date ORDER BY date)
