SELECT created_at::DATE AS date,
       coalesce(sum(amount) FILTER (WHERE status = 'successful'), 0)::DECIMAL(22,2) AS revenue,
       count(*) FILTER (WHERE status = 'successful')::BIGINT AS transactions
FROM payments
WHERE created_at >= TIMESTAMP '2026-06-01 00:00:00'
GROUP BY 1
