WITH last AS (SELECT * FROM (SELECT DISTINCT * FROM entity_changes) WHERE target = 'safari_types' AND op = 'replace'
              AND name <> '' AND duration <> '' AND price <> 0 AND max_guests <> 0
              QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY seq DESC, change_id DESC) = 1)
SELECT s.id, l.name, l.description, l.price, l.duration, l.max_guests, []::VARCHAR[] AS includes, []::VARCHAR[] AS highlights,
       coalesce(l.time_slots, []) AS time_slots, coalesce(l.status = 'active', false) AS is_active, l.ts AS updated_at
FROM safari_types s JOIN last l ON l.target_id = s.id
UNION ALL
SELECT id, name, description, price, duration, max_guests, includes, highlights, time_slots, is_active, updated_at
FROM safari_types WHERE id NOT IN (SELECT target_id FROM last)
