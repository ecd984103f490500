-- builds on: daily_rates_school
SELECT date, school_abbrev, enrolled, present, absent, pct_present FROM daily_rates_school
