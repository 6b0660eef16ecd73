SELECT count(*)::BIGINT AS total_bookings,
       count(*) FILTER (WHERE status = 'confirmed')::BIGINT AS confirmed_bookings,
       count(*) FILTER (WHERE status = 'pending')::BIGINT AS pending_bookings,
       count(*) FILTER (WHERE status = 'cancelled')::BIGINT AS cancelled_bookings,
       coalesce(sum(total_amount) FILTER (WHERE status = 'confirmed'), 0)::DECIMAL(22,2) AS total_revenue
FROM bookings
WHERE created_at >= TIMESTAMP '2026-06-01 00:00:00'
