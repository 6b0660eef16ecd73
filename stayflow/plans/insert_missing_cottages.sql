WITH c AS (SELECT DISTINCT change_id, seq, target_id,
                  CASE WHEN type IS NULL OR type = '' THEN regexp_replace(lower(name), '\s+', '-', 'g') ELSE type END AS k
           FROM entity_changes WHERE target = 'cottages' AND op = 'insert' AND name IS NOT NULL AND name <> ''),
f AS (SELECT * FROM c WHERE k NOT IN (SELECT type FROM cottages WHERE type IS NOT NULL))
SELECT change_id, target_id AS new_id, k AS type
FROM f WHERE seq = (SELECT min(seq) FROM f f2 WHERE f2.k = f.k)
