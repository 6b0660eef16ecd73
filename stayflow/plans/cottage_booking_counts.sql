SELECT c.id, c.name,
       count(b.id)::BIGINT AS total_bookings,
       count(b.id) FILTER (WHERE b.status = 'confirmed')::BIGINT AS confirmed_bookings
FROM cottages c LEFT JOIN bookings b ON b.cottage_id = c.id
GROUP BY c.id, c.name
