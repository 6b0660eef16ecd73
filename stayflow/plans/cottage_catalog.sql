SELECT id, name, type, description, max_guests, base_price,
       coalesce(amenities, ['AC', 'WiFi', 'Kitchen', 'Private Bathroom']) AS amenities,
       coalesce(images, []::VARCHAR[]) AS images,
       true AS is_active, 0::INTEGER AS total_bookings,
       row_number() OVER (ORDER BY base_price, id)::INTEGER AS position
FROM cottages WHERE is_active
