WITH r AS (
  SELECT p.id, p.booking_id, p.amount, p.created_at, b.booking_reference, b.check_in_date, b.check_out_date,
         c.name AS cottage_name, c.type AS cottage_type,
         row_number() OVER (ORDER BY p.created_at DESC, p.id)::INTEGER AS position
  FROM payments p JOIN bookings b ON b.id = p.booking_id JOIN cottages c ON c.id = b.cottage_id
  WHERE p.status = 'successful' AND p.payment_method = 'razorpay'
    AND p.created_at >= TIMESTAMP '2026-01-01 00:00:00' AND p.created_at < TIMESTAMP '2026-02-01 00:00:00')
SELECT * FROM r WHERE position <= 20
