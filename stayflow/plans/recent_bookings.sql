WITH g AS (
  SELECT b.*, c.name AS cottage_name, c.type AS cottage_type,
         CASE WHEN json_valid(b.guest_details) AND json_type(b.guest_details::JSON) = 'OBJECT' THEN b.guest_details END AS j
  FROM bookings b JOIN cottages c ON c.id = b.cottage_id)
SELECT id, booking_reference, created_at AS booking_date, cottage_name, cottage_type,
       coalesce(nullif(j->>'$.name', ''), 'Unknown Customer') AS customer_name,
       coalesce(nullif(j->>'$.email', ''), '') AS customer_email,
       coalesce(nullif(j->>'$.phone', ''), '') AS customer_phone,
       row_number() OVER (ORDER BY created_at DESC, id)::INTEGER AS position
FROM g ORDER BY created_at DESC, id LIMIT 10
