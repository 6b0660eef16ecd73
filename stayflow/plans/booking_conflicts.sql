WITH r AS (SELECT DISTINCT request_id, cottage_type, check_in AS a, check_out AS b FROM booking_requests
           WHERE check_in IS NOT NULL AND check_out IS NOT NULL),
slug AS (SELECT type, min(id) AS id FROM cottages WHERE is_active GROUP BY type)
SELECT r.request_id, bk.id AS booking_id, bk.cottage_id, bk.check_in_date, bk.check_out_date, bk.status
FROM r JOIN slug s ON s.type = r.cottage_type
JOIN bookings bk ON bk.cottage_id = s.id AND bk.status IN ('pending', 'confirmed')
 AND ((bk.check_in_date <= r.a AND bk.check_out_date > r.a) OR (bk.check_in_date < r.b AND bk.check_out_date >= r.b)
   OR (bk.check_in_date >= r.a AND bk.check_out_date <= r.b))
