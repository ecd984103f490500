-- builds on: daily_rates_school, daily_rates_school_grade, daily_rates_homeroom
SELECT level_name, date, school_abbrev, grade_level, home_room, enrolled, present, absent, pct_present
FROM (
    SELECT 'school' AS level_name, * FROM daily_rates_school
    UNION ALL BY NAME
    SELECT 'grade' AS level_name, * FROM daily_rates_school_grade
    UNION ALL BY NAME
    SELECT 'homeroom' AS level_name, * FROM daily_rates_homeroom
)
