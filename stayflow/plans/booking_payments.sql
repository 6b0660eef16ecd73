SELECT p.id, p.booking_id, p.amount, p.payment_method, p.status, p.created_at,
       b.booking_reference, b.total_amount AS booking_amount,
       row_number() OVER (PARTITION BY p.booking_id ORDER BY p.created_at DESC, p.id)::INTEGER AS position
FROM payments p JOIN bookings b ON b.id = p.booking_id
