SELECT c.id AS cottage_id, c.name AS cottage_name,
       count(b.id)::BIGINT AS total_bookings,
       count(b.id) FILTER (WHERE b.status = 'confirmed')::BIGINT AS confirmed_bookings
FROM cottages c LEFT JOIN bookings b ON b.cottage_id = c.id
WHERE b.id IS NULL OR b.created_at >= TIMESTAMP '2026-06-01 00:00:00'
GROUP BY c.id, c.name
