SELECT id, email,
       CASE WHEN name IS NOT NULL AND name <> '' THEN name
            ELSE trim(coalesce(first_name, '') || ' ' || coalesce(last_name, '')) END AS name,
       role, is_active
FROM users WHERE role IN ('admin', 'manager') AND is_active
