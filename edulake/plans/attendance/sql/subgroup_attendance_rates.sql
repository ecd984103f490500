-- builds on: to_date_rates_school
WITH totals AS (
    SELECT
        date, school_abbrev, lunchstatus,
        sum(enrolled)::BIGINT AS enrolled, sum(present) AS present, sum(absent) AS absent
    FROM attendance_fact
    LEFT JOIN students ON students.id = studentid
    GROUP BY ALL
),
whole_schools AS (SELECT date, school_abbrev, ytd_ada AS school_ytd_ada FROM to_date_rates_school)
SELECT
    totals.*,
    100 * sum(present) OVER so_far / nullif(sum(enrolled) OVER so_far, 0) AS ytd_ada,
    school_ytd_ada,
    ytd_ada - school_ytd_ada AS ytd_gap
FROM totals
JOIN whole_schools USING (date, school_abbrev)
WINDOW so_far AS (PARTITION BY school_abbrev, lunchstatus ORDER BY date)
