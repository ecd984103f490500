-- builds on: change_gate_saved_state, downloaded_results
WITH visible AS (
    SELECT district_id, term_label, last_refresh_at AS refreshed_at, max(downloaded_at) AS downloaded_at
    FROM assessment_archive_landing
    JOIN change_gate_saved_state USING (district_id)
    WHERE table_id = 'assessmentresults' AND table_name = 'AssessmentResults'
        AND downloaded_at <= last_refresh_at
    GROUP BY ALL
)
SELECT
    district_id, term_label, subject, refreshed_at,
    count(*) AS tests, count(DISTINCT student_number) AS students, avg(score) AS mean_score
FROM downloaded_results
JOIN visible USING (district_id, term_label, downloaded_at)
WHERE subject IS NOT NULL
GROUP BY ALL
