SELECT c.id, false AS is_active, c.updated_at
FROM cottages c
WHERE c.id IN (SELECT target_id FROM entity_changes WHERE target = 'cottages' AND op = 'deactivate')
