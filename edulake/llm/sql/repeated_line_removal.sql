WITH lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
),
keyed AS (
    SELECT *, translate(
        trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER alike >= 5 AND doc_id < max(doc_id) OVER alike AS goes
    FROM keyed
    WINDOW alike AS (PARTITION BY key)
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
