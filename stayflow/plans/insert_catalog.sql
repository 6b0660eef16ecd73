WITH r AS (SELECT DISTINCT * FROM entity_changes
           WHERE op = 'insert' AND target IN ('cottages', 'packages', 'safari_types')),
k AS (SELECT *, CASE
        WHEN target = 'cottages' AND (name IS NULL OR name = '') THEN 'missing_field'
        WHEN target = 'packages' AND (name IS NULL OR name = '' OR type IS NULL OR type = ''
             OR price_multiplier IS NULL OR price_multiplier = 0) THEN 'missing_field'
        WHEN target = 'safari_types' AND (name IS NULL OR name = '' OR price IS NULL OR price = 0
             OR duration IS NULL OR duration = '' OR max_guests IS NULL OR max_guests = 0) THEN 'missing_field'
      END AS reason FROM r)
SELECT change_id, target, target_id AS new_id,
       CASE WHEN reason IS NULL AND target = 'cottages' THEN
         CASE WHEN type IS NULL OR type = '' THEN regexp_replace(lower(name), '\s+', '-', 'g') ELSE type END END AS type_value,
       CASE WHEN target = 'cottages' THEN
         CASE WHEN price IS NULL OR price = 0 THEN 15000 ELSE price END END::DECIMAL(12,2) AS base_price,
       CASE WHEN target = 'cottages' THEN
         CASE WHEN max_guests IS NULL OR max_guests = 0 THEN 4 ELSE max_guests END END::INTEGER AS max_guests,
       reason AS reject_reason
FROM k
