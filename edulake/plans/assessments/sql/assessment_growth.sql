-- builds on: assessment_results_load
SELECT
    student_number,
    subject,
    max(score) FILTER (term_name = 'Fall 2019-2020') AS fall_score,
    max(score) FILTER (term_name = 'Winter 2019-2020') AS winter_score,
    winter_score - fall_score AS growth,
    100 * cume_dist() OVER (PARTITION BY subject ORDER BY growth) AS growth_percentile
FROM assessment_results_load
WHERE student_number IS NOT NULL AND subject IS NOT NULL
GROUP BY student_number, subject
HAVING growth IS NOT NULL
