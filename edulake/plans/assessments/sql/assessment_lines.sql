WITH files AS (
    SELECT
        district_id, downloaded_at, file_name,
        [line FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') IF line <> '']
            AS lines
    FROM assessment_files
),
numbered AS (
    SELECT * EXCLUDE (lines), generate_subscripts(lines, 1) AS line_number, unnest(lines) AS line FROM files
),
split AS (
    SELECT
        *,
        [
            nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1)
        ] AS fields
    FROM numbered
),
headed AS (
    SELECT *, first(fields) OVER (PARTITION BY district_id, downloaded_at, file_name ORDER BY line_number) AS names
    FROM split
)
SELECT
    *,
    len(regexp_extract_all(line, '"')) % 2 = 0 AND len(fields) = len(names) AS good,
    regexp_replace(fields[list_position(names, 'TermName')], '[ -]', '_', 'g') AS line_label,
    try_cast(regexp_extract(fields[list_position(names, 'StudentID')], '^-?[0-9]+$') AS BIGINT)
        AS student_number
FROM headed
WHERE line_number > 1
