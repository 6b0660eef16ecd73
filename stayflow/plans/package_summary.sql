SELECT p.id, p.name, p.price_multiplier,
       count(b.id)::BIGINT AS total_bookings,
       count(b.id) FILTER (WHERE b.status = 'confirmed')::BIGINT AS confirmed_bookings,
       (sum(b.total_amount) FILTER (WHERE b.status = 'confirmed'))::DOUBLE
         / nullif(count(b.id) FILTER (WHERE b.status = 'confirmed'), 0) AS avg_booking_value
FROM packages p LEFT JOIN bookings b ON b.package_id = p.id
GROUP BY p.id, p.name, p.price_multiplier
