WITH r AS (
  SELECT b.id, b.booking_reference, b.created_at, u.name AS customer_name, u.email AS customer_email,
         u.phone AS customer_phone, c.name AS cottage_name, p.name AS package_name,
         row_number() OVER (ORDER BY b.created_at DESC, b.id)::INTEGER AS position
  FROM bookings b JOIN users u ON u.id = b.user_id
  LEFT JOIN cottages c ON c.id = b.cottage_id LEFT JOIN packages p ON p.id = b.package_id
  WHERE b.status = 'cancelled' AND b.check_in_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30')
SELECT * FROM r WHERE position <= 20
