WITH lines AS (SELECT sb.booking_id, list({'id': sb.id, 'safari_name': s.name, 'price': s.price, 'duration': s.duration,
                      'participants': sb.participants, 'date': sb.date, 'time_slot': sb.time_slot} ORDER BY sb.id) AS safaris
               FROM safari_bookings sb JOIN safari_types s ON s.id = sb.safari_type_id GROUP BY sb.booking_id)
SELECT b.id, b.booking_reference, b.check_in_date, b.check_out_date, b.status, b.total_amount, c.name AS cottage_name,
       c.type AS cottage_type, p.name AS package_name, p.description AS package_description, coalesce(l.safaris, []) AS safaris
FROM bookings b JOIN cottages c ON c.id = b.cottage_id LEFT JOIN packages p ON p.id = b.package_id
LEFT JOIN lines l ON l.booking_id = b.id
