-- builds on: coded_marks
SELECT
    studentid,
    (row_number() OVER (PARTITION BY studentid ORDER BY date))::INT AS days_absent,
    date AS reached_on
FROM (SELECT DISTINCT studentid, date FROM coded_marks WHERE att_code IN ('A', 'S'))
WHERE studentid IS NOT NULL AND date IS NOT NULL
QUALIFY days_absent % 5 = 0
