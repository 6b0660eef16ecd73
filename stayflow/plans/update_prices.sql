WITH ch AS (SELECT DISTINCT * FROM entity_changes
            WHERE op = 'reprice' AND target IN ('cottages', 'packages', 'safari_types')
              AND price IS NOT NULL AND price > 0),
stored AS (SELECT 'cottages' AS kind, id, base_price AS old_price FROM cottages
           UNION ALL SELECT 'packages', id, price FROM packages
           UNION ALL SELECT 'safari_types', id, price FROM safari_types),
last AS (SELECT target, target_id, arg_max({'p': price, 'ts': ts}, seq) AS v FROM ch GROUP BY ALL)
SELECT s.kind, s.id, s.old_price, l.v.p AS new_price, l.v.ts AS updated_at
FROM last l JOIN stored s ON s.kind = l.target AND s.id = l.target_id
