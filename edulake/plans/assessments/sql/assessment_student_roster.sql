-- builds on: assessment_archive_landing
SELECT
    district_id, term_label, student_number,
    count(DISTINCT fields[list_position(names, 'SchoolName')])
        FILTER (table_name = 'StudentsBySchool') AS school_count,
    count(DISTINCT fields[list_position(names, 'Subject')])
        FILTER (table_name = 'AssessmentResults') AS subject_count,
    count(DISTINCT fields[list_position(names, 'ClassName')])
        FILTER (table_name = 'ClassAssignments') AS class_count,
    count(DISTINCT fields[list_position(names, 'Program')])
        FILTER (table_name = 'ProgramAssignments') AS program_count,
    count(DISTINCT fields[list_position(names, 'Accommodation')])
        FILTER (table_name = 'AccommodationAssignment') AS accommodation_count,
    subject_count > 0 AS tested
FROM assessment_lines
JOIN assessment_archive_landing USING (district_id, downloaded_at)
WHERE file_name = table_name || '.csv' AND published_name IS NOT NULL AND good AND student_number IS NOT NULL
GROUP BY district_id, term_label, student_number
HAVING bool_or(table_name = 'StudentsBySchool')
