WITH rows AS (
  SELECT 'cottage' AS kind, id, name, base_price AS price, is_active FROM cottages
  UNION ALL SELECT 'package', id, name, price, is_active FROM packages
  UNION ALL SELECT 'safari', id, name, price, is_active FROM safari_types)
SELECT kind, id, name, price,
       CASE WHEN is_active THEN 'active' ELSE 'inactive' END AS status,
       row_number() OVER (PARTITION BY kind ORDER BY price NULLS FIRST, id)::INTEGER AS position
FROM rows
