WITH s AS (SELECT id, cottage_id, check_in_date AS i, check_out_date AS o FROM bookings
           WHERE cottage_id IS NOT NULL AND status IN ('pending', 'confirmed') AND check_out_date > check_in_date)
SELECT x.id AS booking_id, x.cottage_id, count(*)::BIGINT AS overlapping_bookings
FROM s x JOIN s y ON x.cottage_id = y.cottage_id AND x.id <> y.id AND x.i < y.o AND y.i < x.o
GROUP BY x.id, x.cottage_id
