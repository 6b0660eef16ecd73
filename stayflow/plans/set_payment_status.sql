WITH ch AS (SELECT DISTINCT * FROM booking_changes
            WHERE kind = 'payment_status' AND payment_status IN ('pending', 'paid', 'failed', 'refunded')
              AND booking_id IN (SELECT id FROM bookings)
              AND NOT (payment_status = 'paid' AND coalesce(transaction_id, '') <> ''
                       AND coalesce(payment_method, '') = '')),
last AS (SELECT booking_id, arg_max({'ps': payment_status, 'pm': payment_method, 'ts': ts}, seq) AS v,
                count(*) FILTER (WHERE payment_status = 'paid' AND coalesce(transaction_id, '') <> '') AS added
         FROM ch GROUP BY booking_id)
SELECT b.id,
       CASE WHEN l.booking_id IS NULL THEN b.payment_status ELSE l.v.ps END AS payment_status,
       CASE WHEN l.booking_id IS NULL THEN b.payment_method ELSE l.v.pm END AS payment_method,
       CASE WHEN l.booking_id IS NULL THEN b.updated_at ELSE l.v.ts END AS updated_at,
       coalesce(l.added, 0)::BIGINT AS added_payments
FROM bookings b LEFT JOIN last l ON l.booking_id = b.id
