WITH g AS (
  SELECT id, created_at,
         CASE WHEN json_valid(guest_details) AND json_type(guest_details::JSON) = 'OBJECT' THEN guest_details END AS j
  FROM bookings)
SELECT id,
       coalesce(nullif(j->>'$.name', ''), 'Unknown Customer') AS customer_name,
       coalesce(nullif(j->>'$.email', ''), '') AS customer_email,
       coalesce(nullif(j->>'$.phone', ''), '') AS customer_phone,
       created_at AS booking_date
FROM g
