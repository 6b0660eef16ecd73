SELECT c.id AS cottage_id, c.name AS cottage_name,
       count(*)::BIGINT AS total_bookings,
       count(*) FILTER (WHERE b.status = 'confirmed')::BIGINT AS confirmed_bookings,
       round(100.0 * count(*) FILTER (WHERE b.status = 'confirmed') / count(*), 2)::DECIMAL(5,2) AS occupancy_rate
FROM bookings b JOIN cottages c ON c.id = b.cottage_id
WHERE b.check_in_date >= DATE '2025-01-01' AND b.check_out_date <= DATE '2025-12-31'
GROUP BY c.id, c.name
