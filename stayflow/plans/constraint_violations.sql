SELECT 'users' AS table_name, 'primary_key' AS rule, 'id' AS column_name, id AS row_id, id::VARCHAR AS value FROM users GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'cottages', 'primary_key', 'id', id, id::VARCHAR FROM cottages GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'packages', 'primary_key', 'id', id, id::VARCHAR FROM packages GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'safari_types', 'primary_key', 'id', id, id::VARCHAR FROM safari_types GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'bookings', 'primary_key', 'id', id, id::VARCHAR FROM bookings GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'safari_bookings', 'primary_key', 'id', id, id::VARCHAR FROM safari_bookings GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'payments', 'primary_key', 'id', id, id::VARCHAR FROM payments GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'safari_enquiries', 'primary_key', 'id', id, id::VARCHAR FROM safari_enquiries GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'users', 'unique', 'email', id, email FROM users
  WHERE email IN (SELECT email FROM users GROUP BY email HAVING count(*) > 1)
UNION ALL SELECT 'bookings', 'unique', 'booking_reference', id, booking_reference FROM bookings
  WHERE booking_reference IN (SELECT booking_reference FROM bookings GROUP BY booking_reference HAVING count(*) > 1)
UNION ALL SELECT 'users', 'not_null', 'email', id, NULL FROM users WHERE email IS NULL
UNION ALL SELECT 'users', 'not_null', 'password_hash', id, NULL FROM users WHERE password_hash IS NULL
UNION ALL SELECT 'cottages', 'not_null', 'name', id, NULL FROM cottages WHERE name IS NULL
UNION ALL SELECT 'cottages', 'not_null', 'type', id, NULL FROM cottages WHERE type IS NULL
UNION ALL SELECT 'cottages', 'not_null', 'base_price', id, NULL FROM cottages WHERE base_price IS NULL
UNION ALL SELECT 'cottages', 'not_null', 'max_guests', id, NULL FROM cottages WHERE max_guests IS NULL
UNION ALL SELECT 'packages', 'not_null', 'name', id, NULL FROM packages WHERE name IS NULL
UNION ALL SELECT 'packages', 'not_null', 'price_multiplier', id, NULL FROM packages WHERE price_multiplier IS NULL
UNION ALL SELECT 'safari_types', 'not_null', 'name', id, NULL FROM safari_types WHERE name IS NULL
UNION ALL SELECT 'safari_types', 'not_null', 'price', id, NULL FROM safari_types WHERE price IS NULL
UNION ALL SELECT 'bookings', 'not_null', 'booking_reference', id, NULL FROM bookings WHERE booking_reference IS NULL
UNION ALL SELECT 'bookings', 'not_null', 'check_in_date', id, NULL FROM bookings WHERE check_in_date IS NULL
UNION ALL SELECT 'bookings', 'not_null', 'check_out_date', id, NULL FROM bookings WHERE check_out_date IS NULL
UNION ALL SELECT 'bookings', 'not_null', 'total_amount', id, NULL FROM bookings WHERE total_amount IS NULL
UNION ALL SELECT 'safari_bookings', 'not_null', 'booking_id', id, NULL FROM safari_bookings WHERE booking_id IS NULL
UNION ALL SELECT 'safari_bookings', 'not_null', 'safari_type_id', id, NULL FROM safari_bookings WHERE safari_type_id IS NULL
UNION ALL SELECT 'safari_bookings', 'not_null', 'participants', id, NULL FROM safari_bookings WHERE participants IS NULL
UNION ALL SELECT 'safari_bookings', 'not_null', 'date', id, NULL FROM safari_bookings WHERE date IS NULL
UNION ALL SELECT 'safari_bookings', 'not_null', 'time_slot', id, NULL FROM safari_bookings WHERE time_slot IS NULL
UNION ALL SELECT 'payments', 'not_null', 'booking_id', id, NULL FROM payments WHERE booking_id IS NULL
UNION ALL SELECT 'payments', 'not_null', 'amount', id, NULL FROM payments WHERE amount IS NULL
UNION ALL SELECT 'payments', 'not_null', 'payment_method', id, NULL FROM payments WHERE payment_method IS NULL
UNION ALL SELECT 'safari_enquiries', 'not_null', 'safari_id', id, NULL FROM safari_enquiries WHERE safari_id IS NULL
UNION ALL SELECT 'bookings', 'foreign_key', 'user_id', id, user_id::VARCHAR FROM bookings
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
UNION ALL SELECT 'bookings', 'foreign_key', 'cottage_id', id, cottage_id::VARCHAR FROM bookings
  WHERE cottage_id IS NOT NULL AND cottage_id NOT IN (SELECT id FROM cottages)
UNION ALL SELECT 'bookings', 'foreign_key', 'package_id', id, package_id::VARCHAR FROM bookings
  WHERE package_id IS NOT NULL AND package_id NOT IN (SELECT id FROM packages)
UNION ALL SELECT 'safari_bookings', 'foreign_key', 'booking_id', id, booking_id::VARCHAR FROM safari_bookings
  WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT id FROM bookings)
UNION ALL SELECT 'safari_bookings', 'foreign_key', 'safari_type_id', id, safari_type_id::VARCHAR FROM safari_bookings
  WHERE safari_type_id IS NOT NULL AND safari_type_id NOT IN (SELECT id FROM safari_types)
UNION ALL SELECT 'payments', 'foreign_key', 'booking_id', id, booking_id::VARCHAR FROM payments
  WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT id FROM bookings)
UNION ALL SELECT 'safari_enquiries', 'foreign_key', 'safari_id', id, safari_id::VARCHAR FROM safari_enquiries
  WHERE safari_id IS NOT NULL AND safari_id NOT IN (SELECT id FROM safari_types)
