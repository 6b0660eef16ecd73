SELECT sb.id, sb.booking_id, sb.safari_type_id, sb.participants, sb.date, sb.time_slot,
       s.name AS safari_name, s.price, s.duration
FROM safari_bookings sb JOIN safari_types s ON s.id = sb.safari_type_id
