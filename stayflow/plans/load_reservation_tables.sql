WITH counts AS (
  SELECT 'users' AS table_name, count(*) AS rows_read,
         count(*) FILTER (WHERE id IS NOT NULL AND email IS NOT NULL AND password_hash IS NOT NULL
           AND id IN (SELECT id FROM users GROUP BY id HAVING count(*) = 1)) AS rows_kept FROM users
  UNION ALL SELECT 'cottages', count(*), count(*) FILTER (WHERE id IS NOT NULL AND name IS NOT NULL AND type IS NOT NULL
           AND base_price IS NOT NULL AND max_guests IS NOT NULL
           AND id IN (SELECT id FROM cottages GROUP BY id HAVING count(*) = 1)) FROM cottages
  UNION ALL SELECT 'packages', count(*), count(*) FILTER (WHERE id IS NOT NULL AND name IS NOT NULL
           AND price_multiplier IS NOT NULL AND id IN (SELECT id FROM packages GROUP BY id HAVING count(*) = 1)) FROM packages
  UNION ALL SELECT 'safari_types', count(*), count(*) FILTER (WHERE id IS NOT NULL AND name IS NOT NULL
           AND price IS NOT NULL AND id IN (SELECT id FROM safari_types GROUP BY id HAVING count(*) = 1)) FROM safari_types
  UNION ALL SELECT 'bookings', count(*), count(*) FILTER (WHERE id IS NOT NULL AND booking_reference IS NOT NULL
           AND check_in_date IS NOT NULL AND check_out_date IS NOT NULL AND total_amount IS NOT NULL
           AND id IN (SELECT id FROM bookings GROUP BY id HAVING count(*) = 1)
           AND booking_reference IN (SELECT booking_reference FROM bookings GROUP BY 1 HAVING count(*) = 1)) FROM bookings
  UNION ALL SELECT 'safari_bookings', count(*), count(*) FILTER (WHERE id IS NOT NULL AND booking_id IS NOT NULL
           AND safari_type_id IS NOT NULL AND participants IS NOT NULL AND date IS NOT NULL AND time_slot IS NOT NULL
           AND id IN (SELECT id FROM safari_bookings GROUP BY id HAVING count(*) = 1)) FROM safari_bookings
  UNION ALL SELECT 'payments', count(*), count(*) FILTER (WHERE id IS NOT NULL AND booking_id IS NOT NULL
           AND amount IS NOT NULL AND payment_method IS NOT NULL
           AND id IN (SELECT id FROM payments GROUP BY id HAVING count(*) = 1)) FROM payments
  UNION ALL SELECT 'safari_enquiries', count(*), count(*) FILTER (WHERE id IS NOT NULL AND safari_id IS NOT NULL
           AND id IN (SELECT id FROM safari_enquiries GROUP BY id HAVING count(*) = 1)) FROM safari_enquiries)
SELECT table_name, rows_read::BIGINT AS rows_read, rows_kept::BIGINT AS rows_kept,
       (rows_read - rows_kept)::BIGINT AS rows_quarantined
FROM counts
