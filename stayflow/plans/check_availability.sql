WITH r AS (SELECT DISTINCT request_id, cottage_type, check_in, check_out,
                  coalesce(adults, 0) + coalesce(children, 0) AS guests FROM booking_requests),
slug AS (SELECT type, min(id) AS id FROM cottages WHERE is_active GROUP BY type),
rc AS (SELECT r.*, s.id AS cottage_id, c.max_guests FROM r LEFT JOIN slug s ON s.type = r.cottage_type
       LEFT JOIN cottages c ON c.id = s.id),
early AS (SELECT *, CASE
    WHEN check_in IS NULL OR check_out IS NULL OR guests = 0 THEN 'missing_field'
    WHEN check_out <= check_in THEN 'invalid_range'
    WHEN cottage_id IS NULL THEN 'not_found'
    WHEN guests > max_guests THEN 'over_capacity' END AS early FROM rc),
counted AS (SELECT e.*, CASE WHEN early IS NULL THEN (
    SELECT count(*) FROM bookings b WHERE b.cottage_id = e.cottage_id AND b.status IN ('pending', 'confirmed')
      AND ((b.check_in_date <= e.check_in AND b.check_out_date > e.check_in)
        OR (b.check_in_date < e.check_out AND b.check_out_date >= e.check_out)
        OR (b.check_in_date >= e.check_in AND b.check_out_date <= e.check_out))) END AS conflicting_bookings
  FROM early e)
SELECT request_id, cottage_id,
       coalesce(early, CASE WHEN conflicting_bookings > 0 THEN 'conflict' END) IS NULL AS available,
       conflicting_bookings::BIGINT AS conflicting_bookings,
       (check_out - check_in)::INTEGER AS nights,
       coalesce(early, CASE WHEN conflicting_bookings > 0 THEN 'conflict' END) AS reject_reason
FROM counted
