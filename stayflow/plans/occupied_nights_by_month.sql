WITH n AS (
  SELECT cottage_id, unnest(generate_series(check_in_date, check_out_date - 1, INTERVAL 1 DAY))::DATE AS night
  FROM bookings
  WHERE cottage_id IS NOT NULL AND status IN ('confirmed', 'completed') AND check_out_date > check_in_date)
SELECT cottage_id, date_trunc('month', night)::DATE AS month,
       count(DISTINCT night)::BIGINT AS occupied_nights, count(*)::BIGINT AS booked_nights,
       count(DISTINCT night)::DOUBLE / day(last_day(date_trunc('month', night)::DATE)) AS occupancy
FROM n GROUP BY 1, 2
