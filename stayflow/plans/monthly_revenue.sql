SELECT date_trunc('month', created_at)::DATE AS month,
       sum(total_amount)::DECIMAL(22,2) AS revenue,
       count(*)::BIGINT AS bookings
FROM bookings
WHERE status = 'confirmed' AND created_at >= TIMESTAMP '2025-07-01 00:00:00'
GROUP BY 1
