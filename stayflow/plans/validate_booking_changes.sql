SELECT DISTINCT change_id, kind,
  CASE
    WHEN kind = 'status' AND (status IS NULL OR status = '') THEN 'missing_field'
    WHEN kind = 'status' AND status NOT IN ('pending', 'confirmed', 'cancelled', 'completed') THEN 'invalid_value'
    WHEN kind = 'payment_status' AND (payment_status IS NULL OR payment_status = '') THEN 'missing_field'
    WHEN kind = 'payment_status' AND payment_status NOT IN ('pending', 'paid', 'failed', 'refunded') THEN 'invalid_value'
    WHEN kind = 'payment_order' AND (booking_reference IS NULL OR booking_reference = '' OR amount IS NULL OR amount = 0) THEN 'missing_field'
    WHEN kind = 'payment_callback' AND (gateway_order_id IS NULL OR gateway_order_id = '' OR gateway_payment_id IS NULL
         OR gateway_payment_id = '' OR gateway_signature IS NULL OR gateway_signature = '') THEN 'missing_field'
    WHEN kind = 'offline_confirmation' AND (booking_reference IS NULL OR booking_reference = '') THEN 'missing_field'
  END AS reject_reason
FROM booking_changes
