SELECT count(*)::BIGINT AS total_payments,
       count(*) FILTER (WHERE status = 'successful')::BIGINT AS successful_payments,
       count(*) FILTER (WHERE status = 'pending')::BIGINT AS pending_payments,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed_payments,
       CASE WHEN count(*) > 0 THEN coalesce(sum(amount) FILTER (WHERE status = 'successful'), 0) END::DECIMAL(22,2) AS total_revenue,
       CASE WHEN count(*) > 0 THEN coalesce(sum(amount) FILTER (WHERE status = 'successful'), 0)::DOUBLE / count(*) END AS avg_transaction_value,
       count(*) FILTER (WHERE payment_method = 'razorpay')::BIGINT AS online_payments,
       count(*) FILTER (WHERE payment_method = 'pay_at_property')::BIGINT AS offline_payments
FROM payments
WHERE created_at >= TIMESTAMP '2026-06-01 00:00:00'
