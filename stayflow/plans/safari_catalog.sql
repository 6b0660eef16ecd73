SELECT id, name, description, price, duration, max_guests,
       coalesce(includes, []::VARCHAR[]) AS includes,
       coalesce(highlights, []::VARCHAR[]) AS highlights,
       coalesce(time_slots, []::VARCHAR[]) AS time_slots,
       row_number() OVER (ORDER BY price, id)::INTEGER AS position
FROM safari_types WHERE is_active
