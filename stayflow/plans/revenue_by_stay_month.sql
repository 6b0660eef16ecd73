WITH s AS (
  SELECT cottage_id, total_amount, check_in_date AS i, check_out_date AS o, check_out_date - check_in_date AS n
  FROM bookings
  WHERE cottage_id IS NOT NULL AND status IN ('confirmed', 'completed') AND check_out_date > check_in_date),
m AS (
  SELECT s.*, unnest(generate_series(date_trunc('month', i), date_trunc('month', o - 1), INTERVAL 1 MONTH))::DATE AS month
  FROM s),
p AS (
  SELECT cottage_id, month,
         (least(o, (month + INTERVAL 1 MONTH)::DATE) - greatest(i, month)) AS k,
         least(o, (month + INTERVAL 1 MONTH)::DATE) - i AS t,
         CAST(total_amount * 100 AS HUGEINT) AS cents, n
  FROM m)
SELECT cottage_id, month, sum(k)::BIGINT AS nights,
       (sum((2 * cents * t + n) // (2 * n) - (2 * cents * (t - k) + n) // (2 * n)) / 100)::DECIMAL(22,2) AS revenue
FROM p GROUP BY cottage_id, month
