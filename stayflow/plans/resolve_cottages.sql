WITH ids AS (SELECT DISTINCT cottage_type AS identifier FROM booking_requests WHERE cottage_type IS NOT NULL),
slug AS (SELECT type, min(id) AS id FROM cottages WHERE is_active GROUP BY type),
pick AS (
  SELECT i.identifier,
         coalesce(s.id, (SELECT c.id FROM cottages c WHERE c.is_active AND c.id::VARCHAR = i.identifier)) AS cottage_id
  FROM ids i LEFT JOIN slug s ON s.type = i.identifier)
SELECT p.identifier, p.cottage_id, c.name, c.base_price, coalesce(c.amenities, []::VARCHAR[]) AS amenities
FROM pick p LEFT JOIN cottages c ON c.id = p.cottage_id
