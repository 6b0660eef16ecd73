SELECT count(*)::BIGINT AS total_bookings,
       count(*) FILTER (WHERE status = 'confirmed')::BIGINT AS confirmed_bookings,
       count(*) FILTER (WHERE status = 'pending')::BIGINT AS pending_bookings,
       count(*) FILTER (WHERE status = 'cancelled')::BIGINT AS cancelled_bookings,
       count(*) FILTER (WHERE payment_status = 'paid')::BIGINT AS paid_bookings,
       CASE WHEN count(*) > 0 THEN coalesce(sum(total_amount) FILTER (WHERE payment_status = 'paid'), 0) END::DECIMAL(22,2) AS total_revenue,
       CASE WHEN count(*) > 0 THEN coalesce(sum(total_amount) FILTER (WHERE payment_status = 'paid'), 0)::DOUBLE / count(*) END AS avg_booking_value
FROM bookings
WHERE created_at >= TIMESTAMP '2026-06-01 00:00:00'
