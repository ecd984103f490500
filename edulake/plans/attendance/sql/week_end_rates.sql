-- builds on: to_date_rates_school_grade
SELECT
    school_abbrev, grade_level, week_of_date, date, week_in_sy, quarter, cum_weekly_present,
    cum_weekly_enrolled, weekly_ada_fixed, quarterly_ada_fixed, ytd_ada
FROM to_date_rates_school_grade
QUALIFY row_number() OVER (PARTITION BY school_abbrev, grade_level, week_of_date ORDER BY date DESC) = 1
