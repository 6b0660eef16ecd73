WITH t AS (
  SELECT p.id, p.name, p.type,
         count(b.id)::BIGINT AS total_bookings,
         count(b.id) FILTER (WHERE b.status = 'confirmed')::BIGINT AS confirmed_bookings,
         coalesce(sum(b.total_amount) FILTER (WHERE b.status = 'confirmed'), 0)::DECIMAL(22,2) AS total_revenue,
         CASE WHEN count(b.id) = 0 THEN 0.0
              ELSE coalesce(sum(b.total_amount) FILTER (WHERE b.status = 'confirmed'), 0)::DOUBLE / count(b.id) END
           AS avg_booking_value
  FROM packages p LEFT JOIN bookings b ON b.package_id = p.id
  WHERE p.is_active
  GROUP BY p.id, p.name, p.type)
SELECT *, row_number() OVER (ORDER BY confirmed_bookings DESC, id)::INTEGER AS position FROM t
