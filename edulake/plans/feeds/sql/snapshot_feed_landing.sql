-- builds on: snapshot_records
SELECT
    feed, pulled_at, school_name, id, student_number,
    len([kind FOR kind IN json_type(record, '$.*') IF kind <> 'NULL'])::INT AS field_count,
    len(json_extract(record, '$.*[*]'))::INT AS child_count
FROM snapshot_records
WHERE feed IN ('referrals', 'users', 'incidents', 'suspensions')
