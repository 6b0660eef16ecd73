WITH r AS (SELECT DISTINCT * FROM entity_changes WHERE target = 'users' AND op = 'register'),
k AS (SELECT change_id, seq, target_id, lower(email) AS em, trim(first_name) AS fn, trim(last_name) AS ln,
             CASE WHEN email IS NULL OR password_hash IS NULL OR first_name IS NULL OR last_name IS NULL THEN 'missing_field'
                  WHEN NOT regexp_full_match(email, '[^\s@]+@[^\s@]+\.[^\s@]+') OR length(trim(first_name)) < 2
                       OR length(trim(last_name)) < 2
                       OR (phone IS NOT NULL AND NOT regexp_full_match(phone, '\+?[0-9 ]{10,15}')) THEN 'invalid_value'
             END AS early
      FROM r),
c AS (SELECT *, em IN (SELECT email FROM users WHERE email IS NOT NULL) AS taken FROM k),
f AS (SELECT em, min(seq) AS first_seq FROM c WHERE early IS NULL AND NOT taken GROUP BY em)
SELECT c.change_id, c.target_id AS new_id, c.em AS email, c.fn AS first_name, c.ln AS last_name,
       coalesce(c.early, CASE WHEN c.taken OR c.seq <> f.first_seq THEN 'duplicate' END) AS reject_reason
FROM c LEFT JOIN f ON f.em = c.em
