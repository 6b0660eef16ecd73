SELECT date_trunc('month', created_at)::DATE AS period,
       count(*)::BIGINT AS total_bookings,
       sum(total_amount)::DECIMAL(22,2) AS revenue,
       sum(total_amount)::DOUBLE / count(*) AS avg_booking_value
FROM bookings
WHERE status = 'confirmed'
  AND created_at BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2026-06-30 00:00:00'
GROUP BY 1
