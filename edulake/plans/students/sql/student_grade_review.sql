WITH kept AS (
    SELECT
        *,
        isfinite(gpa_points) AND isfinite(potentialcrhrs) AND potentialcrhrs > 0
            AND excludefromgpa IS DISTINCT FROM 1 AS in_gpa
    FROM stored_grades
    WHERE termid BETWEEN 2900 AND 2999 AND studentid IS NOT NULL AND storecode IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY studentid, sectionid, course_number, storecode ORDER BY datestored DESC, dcid DESC
    )
)
SELECT
    studentid, storecode,
    count(*) AS courses,
    count(*) FILTER (trim(grade, ' ') IN ('F', 'f')) AS failing,
    coalesce(sum(earnedcrhrs) FILTER (isfinite(earnedcrhrs)), 0) AS credits_earned,
    sum(gpa_points * potentialcrhrs) FILTER (in_gpa) / sum(potentialcrhrs) FILTER (in_gpa) AS gpa
FROM kept
GROUP BY ALL
