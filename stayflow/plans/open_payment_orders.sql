WITH ch AS (SELECT DISTINCT * FROM booking_changes WHERE kind = 'payment_order'),
j AS (SELECT ch.*, b.id AS bid, b.payment_status AS bps,
             CASE WHEN json_valid(ch.guest_details) AND json_type(ch.guest_details::JSON) = 'OBJECT'
                  THEN ch.guest_details END AS g
      FROM ch LEFT JOIN bookings b ON b.booking_reference = ch.booking_reference),
k AS (SELECT *, CASE WHEN booking_reference IS NULL OR booking_reference = '' OR amount IS NULL OR amount = 0
                     THEN 'missing_field' WHEN bid IS NULL THEN 'not_found' WHEN bps = 'paid' THEN 'already_paid' END AS reason
      FROM j)
SELECT change_id,
       CASE WHEN reason IS NULL THEN bid END AS booking_id,
       CASE WHEN reason IS NULL THEN round(amount * 100)::BIGINT END AS amount_paise,
       CASE WHEN reason IS NULL THEN coalesce(nullif(g->>'$.name', ''),
                nullif(concat_ws(' ', nullif(g->>'$.firstName', ''), nullif(g->>'$.lastName', '')), ''), 'Guest') END AS guest_name,
       CASE WHEN reason IS NULL THEN coalesce(nullif(g->>'$.email', ''), '') END AS guest_email,
       reason AS reject_reason
FROM k
