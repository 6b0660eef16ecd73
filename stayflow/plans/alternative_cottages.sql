WITH r AS (SELECT DISTINCT request_id, cottage_type, check_in, check_out,
                  coalesce(adults, 0) + coalesce(children, 0) AS guests FROM booking_requests),
slug AS (SELECT type, min(id) AS id FROM cottages WHERE is_active GROUP BY type),
held AS (SELECT cottage_id, check_in_date AS i, check_out_date AS o FROM bookings WHERE status IN ('pending', 'confirmed')),
own AS (SELECT r.*, c.id AS own_id, c.max_guests FROM r JOIN slug s ON s.type = r.cottage_type JOIN cottages c ON c.id = s.id
        WHERE check_in < check_out AND guests <> 0),
refused AS (SELECT request_id, check_in AS a, check_out AS b, guests,
                   CASE WHEN guests > max_guests THEN 'over_capacity' ELSE 'conflict' END AS reject_reason
            FROM own WHERE guests > max_guests OR EXISTS (SELECT 1 FROM held WHERE cottage_id = own_id
              AND ((i <= check_in AND o > check_in) OR (i < check_out AND o >= check_out) OR (i >= check_in AND o <= check_out)))),
offers AS (SELECT request_id, c.id, c.base_price, row_number() OVER (PARTITION BY request_id ORDER BY c.base_price, c.id) AS n
           FROM refused JOIN cottages c ON c.is_active AND c.max_guests >= guests
           WHERE NOT EXISTS (SELECT 1 FROM held WHERE cottage_id = c.id
             AND ((i <= a AND o > a) OR (i < b AND o >= b) OR (i >= a AND o <= b))))
SELECT r.request_id, r.reject_reason, o.id AS cottage_id, o.base_price
FROM refused r LEFT JOIN offers o ON o.request_id = r.request_id AND o.n = 1
