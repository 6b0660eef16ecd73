WITH ch AS (SELECT DISTINCT change_id, target, target_id FROM entity_changes
            WHERE op = 'delete' AND target IN ('cottages', 'packages', 'safari_types'))
SELECT change_id, target, target_id,
  CASE
    WHEN target = 'cottages' AND target_id NOT IN (SELECT id FROM cottages) THEN 'not_found'
    WHEN target = 'packages' AND target_id NOT IN (SELECT id FROM packages) THEN 'not_found'
    WHEN target = 'safari_types' AND target_id NOT IN (SELECT id FROM safari_types) THEN 'not_found'
    WHEN target = 'cottages' AND EXISTS (SELECT 1 FROM bookings b WHERE b.cottage_id = ch.target_id) THEN 'in_use'
    WHEN target = 'packages' AND EXISTS (SELECT 1 FROM bookings b WHERE b.package_id = ch.target_id) THEN 'in_use'
    WHEN target = 'safari_types' AND (EXISTS (SELECT 1 FROM safari_bookings s WHERE s.safari_type_id = ch.target_id)
         OR EXISTS (SELECT 1 FROM safari_enquiries e WHERE e.safari_id = ch.target_id)) THEN 'in_use'
  END AS reject_reason
FROM ch
