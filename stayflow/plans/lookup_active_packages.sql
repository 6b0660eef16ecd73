WITH r AS (SELECT DISTINCT request_id, package_id FROM booking_requests WHERE package_id IS NOT NULL)
SELECT r.request_id, r.package_id, p.name AS package_name, p.price_multiplier,
       CASE WHEN p.id IS NULL THEN 'not_found' END AS reject_reason
FROM r LEFT JOIN packages p ON p.id = r.package_id AND p.is_active
