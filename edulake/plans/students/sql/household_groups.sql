-- builds on: extract_records
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([person_id, relatedperson_id]) AS a, unnest([relatedperson_id, person_id]) AS b
    FROM extract_records
    WHERE is_current AND source_table = 'relationship' AND person_id IS NOT NULL AND relatedperson_id IS NOT NULL
),
reached (person_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = person_id WHERE origin < b
),
persons AS (SELECT person_id, min(origin) AS household_id FROM reached GROUP BY ALL),
households AS (
    SELECT household_id, count(DISTINCT person_id) AS household_size, count(id) AS students
    FROM persons
    LEFT JOIN students USING (person_id)
    GROUP BY ALL
)
SELECT * FROM persons JOIN households USING (household_id)
