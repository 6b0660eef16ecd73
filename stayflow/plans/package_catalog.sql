SELECT id, name, type, description, price_multiplier, includes_safari, max_safaris,
       row_number() OVER (ORDER BY price_multiplier, id)::INTEGER AS position
FROM packages WHERE is_active
