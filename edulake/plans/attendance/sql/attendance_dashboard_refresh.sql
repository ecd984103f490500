-- builds on: to_date_rates_school, to_date_rates_school_grade, to_date_rates_homeroom, student_ytd_rank
WITH published (table_name, row_count, enrolled, present, absent) AS (
    SELECT 'attend_student', count(*), sum(enrolled), sum(present), sum(absent)
    FROM attendance_fact
    UNION ALL
    SELECT 'attend_date_school', count(*), sum(enrolled), sum(present), sum(absent)
    FROM daily_rates_school
    UNION ALL
    SELECT 'attend_date_school_grade', count(*), sum(enrolled), sum(present), sum(absent)
    FROM daily_rates_school_grade
    UNION ALL
    SELECT 'attend_date_grade_hr', count(*), sum(enrolled), sum(present), sum(absent)
    FROM daily_rates_homeroom
    UNION ALL
    SELECT 'ada_weekly_school', count(*), sum(enrolled), sum(present), sum(absent)
    FROM to_date_rates_school
    UNION ALL
    SELECT 'ada_weekly_school_grade', count(*), sum(enrolled), sum(present), sum(absent)
    FROM to_date_rates_school_grade
    UNION ALL
    SELECT 'ada_weekly_grade_hr', count(*), sum(enrolled), sum(present), sum(absent)
    FROM to_date_rates_homeroom
    UNION ALL
    SELECT 'attend_student_ytd', count(*), sum(enrolled), sum(present), sum(absent)
    FROM student_ytd_rank
)
SELECT
    table_name, row_count,
    coalesce(enrolled, 0)::BIGINT AS enrolled, coalesce(present, 0) AS present, coalesce(absent, 0) AS absent
FROM published
