WITH r AS (SELECT DISTINCT * FROM entity_changes WHERE op = 'insert' AND target IN ('cottages', 'packages', 'safari_types')),
k AS (SELECT *, name IS NOT NULL AND (target = 'packages' OR price IS NOT NULL)
             AND (target <> 'cottages' OR max_guests IS NOT NULL) AS ok FROM r)
SELECT change_id, target, target_id AS new_id,
       CASE WHEN ok AND target = 'cottages' THEN
         CASE WHEN type <> '' THEN type ELSE regexp_replace(lower(name), '\s+', '-', 'g') END END AS type_value,
       CASE WHEN ok THEN price END AS price,
       CASE WHEN ok AND target <> 'packages' THEN max_guests END AS max_guests,
       CASE WHEN ok AND target = 'packages' THEN 1.00::DECIMAL(3,2) END AS price_multiplier,
       CASE WHEN ok THEN coalesce(status = 'active', false) END AS is_active,
       CASE WHEN NOT ok THEN 'missing_field' END AS reject_reason
FROM k
