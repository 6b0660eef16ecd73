WITH r AS (SELECT DISTINCT request_id, package_id, coalesce(adults, 0) + coalesce(children, 0) AS participants
           FROM booking_requests),
k AS (SELECT r.*, least(coalesce(p.max_safaris, 0), 2) AS k FROM r
      JOIN packages p ON p.id = r.package_id AND p.is_active AND p.includes_safari),
ranked AS (SELECT id AS safari_id, name, row_number() OVER (ORDER BY price, id) AS rank
           FROM safari_types WHERE is_active)
SELECT k.request_id, s.safari_id, s.name, 0::DECIMAL(12,2) AS price, k.participants::INTEGER AS participants,
       s.rank::INTEGER AS rank
FROM k JOIN ranked s ON s.rank <= k.k
