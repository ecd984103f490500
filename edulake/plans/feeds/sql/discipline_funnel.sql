-- builds on: snapshot_records
SELECT
    referral.school_name,
    referral.reason,
    count(DISTINCT referral.id) AS referrals,
    count(DISTINCT incident.referral_id) AS with_incident,
    count(DISTINCT referral.id) FILTER (suspension.incident_id IS NOT NULL) AS with_suspension,
    with_suspension / referrals AS suspension_rate
FROM (FROM snapshot_records WHERE feed = 'referrals' AND id IS NOT NULL) referral
LEFT JOIN (FROM snapshot_records WHERE feed = 'incidents') incident ON incident.referral_id = referral.id
LEFT JOIN (FROM snapshot_records WHERE feed = 'suspensions') suspension ON suspension.incident_id = incident.id
GROUP BY referral.school_name, referral.reason
