SELECT id, email, first_name, last_name, phone, date_of_birth, created_at FROM users
