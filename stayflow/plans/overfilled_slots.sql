SELECT s.id AS safari_id, sb.date, sb.time_slot, coalesce(s.max_guests, 0) AS capacity,
       sum(sb.participants)::BIGINT AS booked, count(*)::BIGINT AS lines,
       (sum(sb.participants) - coalesce(s.max_guests, 0))::BIGINT AS excess
FROM safari_bookings sb JOIN safari_types s ON s.id = sb.safari_type_id
GROUP BY s.id, sb.date, sb.time_slot, s.max_guests
HAVING sum(sb.participants) > coalesce(s.max_guests, 0)
