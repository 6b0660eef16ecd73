WITH r AS (
  SELECT b.id AS booking_id, b.payment_status, b.total_amount,
         coalesce((SELECT sum(p.amount) FROM payments p
                   WHERE p.booking_id = b.id AND p.status = 'successful'), 0)::DECIMAL(22,2) AS received
  FROM bookings b)
SELECT *, CASE
    WHEN payment_status = 'paid' AND received = 0 THEN 'paid_without_payment'
    WHEN payment_status = 'paid' AND received > 0 AND received < total_amount THEN 'underpaid'
    WHEN payment_status IS DISTINCT FROM 'paid' AND received >= total_amount AND received > 0 THEN 'unmarked_payment'
  END AS issue
FROM r
WHERE issue IS NOT NULL
