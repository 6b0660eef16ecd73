WITH ch AS (SELECT DISTINCT * FROM booking_changes
            WHERE kind = 'status' AND status IN ('pending', 'confirmed', 'cancelled', 'completed')
              AND booking_id IN (SELECT id FROM bookings)),
last AS (SELECT booking_id, arg_max({'status': status, 'notes': admin_notes, 'ts': ts}, seq) AS v
         FROM ch GROUP BY booking_id)
SELECT b.id,
       CASE WHEN l.booking_id IS NULL THEN b.status ELSE l.v.status END AS status,
       CASE WHEN l.booking_id IS NULL THEN b.admin_notes ELSE l.v.notes END AS admin_notes,
       CASE WHEN l.booking_id IS NULL THEN b.updated_at ELSE l.v.ts END AS updated_at
FROM bookings b LEFT JOIN last l ON l.booking_id = b.id
