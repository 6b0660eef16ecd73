WITH r AS (
  SELECT id, name, email, phone, role, is_active, created_at, last_login,
         row_number() OVER (ORDER BY created_at DESC, id)::INTEGER AS position
  FROM users
  WHERE role = 'customer' AND (name ILIKE '%ka%' OR email ILIKE '%ka%'))
SELECT * FROM r WHERE position <= 20
