WITH g AS (
  SELECT b.*, c.name AS cottage_name, c.type AS cottage_type, p.name AS package_name,
         CASE WHEN json_valid(b.guest_details) AND json_type(b.guest_details::JSON) = 'OBJECT' THEN b.guest_details END AS j
  FROM bookings b JOIN cottages c ON c.id = b.cottage_id LEFT JOIN packages p ON p.id = b.package_id
  WHERE b.status = 'confirmed' AND b.payment_status = 'paid'
    AND b.check_in_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
r AS (
  SELECT id, booking_reference, created_at, cottage_name, cottage_type, package_name,
         coalesce(nullif(j->>'$.name', ''), 'Unknown Customer') AS customer_name,
         coalesce(nullif(j->>'$.email', ''), '') AS customer_email,
         coalesce(nullif(j->>'$.phone', ''), '') AS customer_phone,
         row_number() OVER (ORDER BY created_at DESC, id)::INTEGER AS position
  FROM g)
SELECT * FROM r WHERE position BETWEEN 21 AND 40
