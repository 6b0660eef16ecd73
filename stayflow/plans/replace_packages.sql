WITH last AS (SELECT * FROM (SELECT DISTINCT * FROM entity_changes) WHERE target = 'packages' AND op = 'replace'
              AND name <> '' AND type <> '' AND price_multiplier > 0
              QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY seq DESC, change_id DESC) = 1)
SELECT p.id, l.name, l.type, l.description, l.price_multiplier, l.includes_safari, l.max_safaris,
       coalesce(l.status = 'active', false) AS is_active, l.ts AS updated_at
FROM packages p JOIN last l ON l.target_id = p.id
UNION ALL
SELECT id, name, type, description, price_multiplier, includes_safari, max_safaris, is_active, updated_at
FROM packages WHERE id NOT IN (SELECT target_id FROM last)
