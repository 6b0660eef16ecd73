WITH days AS (SELECT d::DATE AS date FROM range(DATE '2026-07-01', DATE '2026-07-31', INTERVAL 1 DAY) t(d)),
slots AS (SELECT id AS safari_id, coalesce(max_guests, 0) AS capacity, unnest(time_slots) AS time
          FROM safari_types WHERE is_active AND time_slots IS NOT NULL),
load AS (SELECT safari_type_id, date, time_slot, sum(participants) AS booked FROM safari_bookings GROUP BY ALL)
SELECT s.safari_id, d.date, s.time, s.capacity, coalesce(l.booked, 0)::BIGINT AS booked,
       (s.capacity - coalesce(l.booked, 0))::BIGINT AS available_spots,
       s.capacity - coalesce(l.booked, 0) > 0 AS available
FROM slots s CROSS JOIN days d
LEFT JOIN load l ON l.safari_type_id = s.safari_id AND l.date = d.date AND l.time_slot = s.time
