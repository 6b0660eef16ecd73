WITH days AS (SELECT d::DATE AS date FROM range(DATE '2026-07-02', DATE '2027-01-01', INTERVAL 1 DAY) t(d)),
slots AS (SELECT id AS safari_id, coalesce(max_guests, 0) AS capacity, unnest(time_slots) AS time,
                 generate_subscripts(time_slots, 1) AS slot_no
          FROM safari_types WHERE is_active AND time_slots IS NOT NULL),
load AS (SELECT safari_type_id, date, time_slot, count(*) AS n FROM safari_bookings GROUP BY ALL),
grid AS (
  SELECT s.safari_id, d.date, s.slot_no, s.time, s.capacity, coalesce(l.n, 0)::BIGINT AS booked,
         coalesce(l.n, 0) < s.capacity AS available
  FROM slots s CROSS JOIN days d
  LEFT JOIN load l ON l.safari_type_id = s.safari_id AND l.date = d.date AND l.time_slot = s.time)
SELECT safari_id, date,
       list({'time': time, 'available': available, 'capacity': capacity, 'booked': booked} ORDER BY slot_no) AS time_slots
FROM grid GROUP BY safari_id, date HAVING bool_or(available)
