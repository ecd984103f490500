-- builds on: behavior_current_state
WITH weeks AS (
    SELECT
        student_number,
        date_trunc('week', feed_date)::DATE AS week_of_date,
        count(*) AS records,
        sum(if(points > 0, points, 0))::BIGINT AS merits,
        sum(if(points < 0, points, 0))::BIGINT AS demerits
    FROM behavior_current_state
    WHERE student_number IS NOT NULL AND feed_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(merits + demerits) OVER (PARTITION BY student_number ORDER BY week_of_date))::BIGINT AS balance
FROM weeks
