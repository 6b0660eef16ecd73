SELECT b.id, b.booking_reference, b.created_at, u.name AS customer_name, u.email AS customer_email,
       row_number() OVER (ORDER BY b.created_at DESC, b.id)::INTEGER AS position
FROM bookings b JOIN users u ON u.id = b.user_id
ORDER BY b.created_at DESC, b.id LIMIT 10
