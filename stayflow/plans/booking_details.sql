SELECT b.id, b.booking_reference, c.name AS cottage_name, c.type AS cottage_type,
       p.name AS package_name, p.description AS package_description
FROM bookings b JOIN cottages c ON c.id = b.cottage_id LEFT JOIN packages p ON p.id = b.package_id
