WITH given AS (SELECT *, CASE WHEN json_valid(guest_details) THEN CASE WHEN json_type(guest_details, '$.email') = 'VARCHAR'
                 THEN lower(trim(json_extract_string(guest_details, '$.email'))) END END AS given FROM bookings),
b AS (SELECT g.*, coalesce(nullif(g.given, ''), lower(trim(u.email))) AS guest, g.status IN ('confirmed', 'completed') AS stay
      FROM given g LEFT JOIN users u ON u.id = g.user_id)
SELECT guest AS email, count(*) AS bookings, count(*) FILTER (stay) AS stays,
       coalesce(sum(greatest(check_out_date - check_in_date, 0)) FILTER (stay), 0)::BIGINT AS nights,
       coalesce(sum(total_amount) FILTER (stay), 0)::DECIMAL(22,2) AS spent,
       min(check_in_date) FILTER (stay) AS first_check_in, max(check_in_date) FILTER (stay) AS last_check_in,
       guest IN (SELECT lower(trim(email)) FROM users) AS has_account
FROM b WHERE guest <> '' GROUP BY guest
