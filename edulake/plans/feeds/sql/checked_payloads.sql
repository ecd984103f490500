WITH replies AS (
    SELECT DISTINCT * EXCLUDE (body), if(json_valid(body), body, '{}') AS reply FROM feed_payloads
)
SELECT
    * EXCLUDE (reply),
    json_extract(reply, '$.data[*]') AS live,
    json_extract(reply, '$.deleted_data[*]') AS gone,
    json_exists(reply, 'deleted_data') AS reports_deletions,
    json_type(reply, 'data') IS NOT DISTINCT FROM 'ARRAY'
        AND coalesce(json_type(reply, 'deleted_data'), 'ARRAY') = 'ARRAY'
        AND len([item FOR item IN live || gone IF json_type(item) IS DISTINCT FROM 'OBJECT']) = 0 AS readable
FROM replies
