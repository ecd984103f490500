-- builds on: listed_members, coded_marks, daily_rates_school
WITH old_fact AS (
    SELECT
        date, school_abbrev,
        if(att_code = 'D', 0, 1) AS enrolled,
        CASE
            WHEN coalesce(att_code, '') IN ('', 'T', 'E', 'I', 'L') THEN 1
            WHEN att_code = 'H' THEN 0.5
            ELSE 0
        END::DOUBLE AS present,
        (1 - present) * enrolled AS absent
    FROM listed_members
    LEFT JOIN (FROM coded_marks WHERE synced_at < TIMESTAMPTZ '2020-01-15 00:00:00Z') USING (studentid, date)
),
old_totals AS (
    SELECT
        date, school_abbrev,
        sum(enrolled)::BIGINT AS old_enrolled, sum(present) AS old_present, sum(absent) AS old_absent
    FROM old_fact
    GROUP BY ALL
)
SELECT old_totals.*, enrolled AS new_enrolled, present AS new_present, absent AS new_absent
FROM old_totals
JOIN daily_rates_school USING (date, school_abbrev)
WHERE old_enrolled <> enrolled OR old_present <> present OR old_absent <> absent
