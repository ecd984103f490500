-- builds on: assessment_lines
WITH labels AS (
    SELECT district_id, downloaded_at, first(line_label ORDER BY line_number) AS term_label
    FROM assessment_lines
    WHERE good AND file_name = 'StudentsBySchool.csv'
    GROUP BY ALL
)
SELECT
    district_id, downloaded_at, file_name[:-5] AS table_name, term_label,
    count(*) FILTER (good) AS good_lines,
    count(*) FILTER (NOT good) AS bad_lines,
    if(term_label IS NULL, NULL, count(*) FILTER (good AND line_label IS DISTINCT FROM term_label))
        AS other_term_lines,
    CASE WHEN downloaded_at = max(downloaded_at) OVER (PARTITION BY district_id, file_name, term_label)
        THEN table_name || '/' || table_name || '_' || term_label || '.csv'
    END AS published_name
FROM assessment_files
LEFT JOIN labels USING (district_id, downloaded_at)
LEFT JOIN assessment_lines USING (district_id, downloaded_at, file_name)
WHERE file_name IN (
    'AssessmentResults.csv', 'StudentsBySchool.csv', 'ProgramAssignments.csv', 'ClassAssignments.csv',
    'AccommodationAssignment.csv'
)
GROUP BY district_id, downloaded_at, file_name, term_label
