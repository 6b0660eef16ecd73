WITH months AS (SELECT m::DATE AS first_day, (m + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS last_day
                FROM range(DATE '2024-01-01', DATE '2028-01-01', INTERVAL 1 MONTH) t(m))
SELECT c.id AS cottage_id, year(m.first_day)::INTEGER AS year, month(m.first_day)::INTEGER AS month,
       b.id AS booking_id, b.check_in_date, b.check_out_date, b.status
FROM cottages c JOIN bookings b ON b.cottage_id = c.id AND b.status IN ('pending', 'confirmed')
JOIN months m ON b.check_in_date <= m.last_day AND b.check_out_date >= m.first_day
WHERE c.is_active
