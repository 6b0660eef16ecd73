SELECT count(*)::BIGINT AS total, 1::INTEGER AS page, 20::INTEGER AS "limit",
       ceil(count(*) / 20)::BIGINT AS total_pages
FROM bookings b
WHERE b.status = 'confirmed' AND b.check_in_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  AND EXISTS (SELECT 1 FROM cottages c WHERE c.id = b.cottage_id)
