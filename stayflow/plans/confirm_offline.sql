WITH ch AS (SELECT DISTINCT * FROM booking_changes WHERE kind = 'offline_confirmation'),
j AS (SELECT ch.change_id, ch.booking_reference, b.id AS bid, b.payment_status AS bps, b.total_amount
      FROM ch LEFT JOIN bookings b ON b.booking_reference = ch.booking_reference),
k AS (SELECT *, CASE WHEN booking_reference IS NULL OR booking_reference = '' THEN 'missing_field'
                     WHEN bid IS NULL THEN 'not_found' WHEN bps = 'paid' THEN 'already_paid' END AS reason FROM j)
SELECT change_id, CASE WHEN reason IS NULL OR reason = 'already_paid' THEN bid END AS booking_id,
       CASE WHEN reason IS NULL THEN total_amount END AS payment_amount, reason AS reject_reason
FROM k
