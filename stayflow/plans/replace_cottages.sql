WITH ch AS (SELECT DISTINCT * FROM entity_changes
            WHERE target = 'cottages' AND op = 'replace' AND target_id IN (SELECT id FROM cottages)
              AND name IS NOT NULL AND type IS NOT NULL AND price IS NOT NULL AND max_guests IS NOT NULL),
last AS (SELECT target_id, arg_max({'name': name, 'type': type, 'description': description, 'price': price,
                                   'max_guests': max_guests, 'amenities': amenities, 'status': status, 'ts': ts}, seq) AS v
         FROM ch GROUP BY target_id)
SELECT c.id,
       CASE WHEN l.target_id IS NULL THEN c.name ELSE l.v.name END AS name,
       CASE WHEN l.target_id IS NULL THEN c.type ELSE l.v.type END AS type,
       CASE WHEN l.target_id IS NULL THEN c.description ELSE l.v.description END AS description,
       CASE WHEN l.target_id IS NULL THEN c.base_price ELSE l.v.price END AS base_price,
       CASE WHEN l.target_id IS NULL THEN c.max_guests ELSE l.v.max_guests END AS max_guests,
       CASE WHEN l.target_id IS NULL THEN c.amenities ELSE coalesce(l.v.amenities, []::VARCHAR[]) END AS amenities,
       CASE WHEN l.target_id IS NULL THEN c.is_active ELSE coalesce(l.v.status = 'active', false) END AS is_active,
       CASE WHEN l.target_id IS NULL THEN c.updated_at ELSE l.v.ts END AS updated_at
FROM cottages c LEFT JOIN last l ON l.target_id = c.id
