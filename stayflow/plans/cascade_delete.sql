WITH dc AS (SELECT id FROM cottages WHERE is_active = false),
db AS (SELECT id FROM bookings WHERE cottage_id IN (SELECT id FROM dc))
SELECT 'cottages' AS table_name, count(*) FILTER (WHERE is_active = false)::BIGINT AS rows_removed,
       count(*) FILTER (WHERE is_active IS DISTINCT FROM false)::BIGINT AS rows_left FROM cottages
UNION ALL
SELECT 'bookings', count(*) FILTER (WHERE cottage_id IN (SELECT id FROM dc)),
       count(*) FILTER (WHERE cottage_id IS NULL OR cottage_id NOT IN (SELECT id FROM dc)) FROM bookings
UNION ALL
SELECT 'safari_bookings', count(*) FILTER (WHERE booking_id IN (SELECT id FROM db)),
       count(*) FILTER (WHERE booking_id NOT IN (SELECT id FROM db)) FROM safari_bookings
UNION ALL
SELECT 'payments', count(*) FILTER (WHERE booking_id IN (SELECT id FROM db)),
       count(*) FILTER (WHERE booking_id NOT IN (SELECT id FROM db)) FROM payments
