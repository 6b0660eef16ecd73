WITH r AS (SELECT DISTINCT request_id, safaris FROM booking_requests),
lines AS (SELECT request_id, generate_subscripts(safaris, 1)::INTEGER AS line_no, unnest(safaris) AS l FROM r),
load AS (SELECT safari_type_id, date, time_slot, sum(participants) AS booked FROM safari_bookings GROUP BY ALL),
j AS (
  SELECT x.request_id, x.line_no, x.l.safari_id AS safari_id, x.l.participants AS participants,
         s.name, s.price, coalesce(s.max_guests, 0) AS cap, s.id AS sid, coalesce(ld.booked, 0) AS booked
  FROM lines x
  LEFT JOIN safari_types s ON s.id = x.l.safari_id AND s.is_active
  LEFT JOIN load ld ON ld.safari_type_id = x.l.safari_id AND ld.date = x.l.date AND ld.time_slot = x.l.time_slot),
k AS (SELECT *, CASE WHEN sid IS NULL THEN 'not_found' WHEN participants > cap - booked THEN 'no_spots' END AS reason FROM j)
SELECT request_id, line_no, safari_id, reason IS NULL AS valid,
       CASE WHEN reason IS NULL THEN name END AS name, CASE WHEN reason IS NULL THEN price END AS price,
       participants, CASE WHEN reason IS NULL THEN (price * participants) END::DECIMAL(22,2) AS total_price,
       reason AS reject_reason
FROM k
