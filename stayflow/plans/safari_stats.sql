WITH t AS (
  SELECT s.id, s.name,
         count(sb.id)::BIGINT AS total_bookings,
         sum(sb.participants)::BIGINT AS total_participants,
         sum(s.price * sb.participants)::DECIMAL(24,2) AS total_revenue,
         avg(sb.participants)::DOUBLE AS avg_participants_per_booking
  FROM safari_types s LEFT JOIN safari_bookings sb ON sb.safari_type_id = s.id
  WHERE s.is_active
  GROUP BY s.id, s.name)
SELECT *, row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, id)::INTEGER AS position FROM t
