WITH ch AS (SELECT DISTINCT * FROM entity_changes
            WHERE target = 'users' AND op = 'set_role' AND role IN ('customer', 'admin', 'manager')),
addr AS (SELECT DISTINCT u.id AS user_id, ch.change_id, ch.seq, ch.ts, ch.role, ch.is_active
         FROM ch JOIN users u ON u.id = ch.target_id OR (ch.email IS NOT NULL AND u.email = ch.email)),
last AS (SELECT user_id, arg_max({'r': role, 'a': is_active, 'ts': ts}, seq) AS v FROM addr GROUP BY user_id)
SELECT u.id,
       CASE WHEN l.user_id IS NULL THEN u.role ELSE l.v.r END AS role,
       CASE WHEN l.user_id IS NULL THEN u.is_active ELSE l.v.a END AS is_active,
       CASE WHEN l.user_id IS NULL THEN u.updated_at ELSE l.v.ts END AS updated_at
FROM users u LEFT JOIN last l ON l.user_id = u.id
