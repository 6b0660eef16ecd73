SELECT s.id, s.name,
       count(sb.id)::BIGINT AS total_bookings,
       sum(sb.participants)::BIGINT AS total_participants,
       sum(s.price * sb.participants)::DECIMAL(24,2) AS total_revenue
FROM safari_types s LEFT JOIN safari_bookings sb ON sb.safari_type_id = s.id
GROUP BY s.id, s.name
