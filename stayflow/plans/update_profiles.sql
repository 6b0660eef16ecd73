WITH ch AS (SELECT DISTINCT * FROM entity_changes
            WHERE target = 'users' AND op = 'patch' AND target_id IN (SELECT id FROM users)),
v AS (SELECT target_id, seq, ts, trim(first_name) AS first_name, trim(last_name) AS last_name, phone, date_of_birth
      FROM ch WHERE NOT ((first_name IS NOT NULL AND length(trim(first_name)) < 2)
                      OR (last_name IS NOT NULL AND length(trim(last_name)) < 2))),
last AS (SELECT target_id, arg_max(ts, seq) AS ts,
                arg_max(first_name, seq) FILTER (WHERE first_name IS NOT NULL) AS fn,
                arg_max(last_name, seq) FILTER (WHERE last_name IS NOT NULL) AS ln,
                arg_max(phone, seq) FILTER (WHERE phone IS NOT NULL) AS ph,
                arg_max(date_of_birth, seq) FILTER (WHERE date_of_birth IS NOT NULL) AS dob
         FROM v GROUP BY target_id)
SELECT u.id, coalesce(l.fn, u.first_name) AS first_name, coalesce(l.ln, u.last_name) AS last_name,
       coalesce(l.ph, u.phone) AS phone, coalesce(l.dob, u.date_of_birth) AS date_of_birth,
       coalesce(l.ts, u.updated_at) AS updated_at
FROM users u LEFT JOIN last l ON l.target_id = u.id
