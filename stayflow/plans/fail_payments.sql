WITH f AS (SELECT gateway_order_id, max(ts) AS ts FROM booking_changes
           WHERE kind = 'payment_failure' AND gateway_order_id IS NOT NULL GROUP BY 1)
SELECT p.id, 'failed' AS status, f.ts AS updated_at
FROM payments p JOIN f ON f.gateway_order_id = p.gateway_order_id
