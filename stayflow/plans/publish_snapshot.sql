SELECT id, booking_reference, user_id, cottage_id, package_id, check_in_date, check_out_date, adults, children,
       total_amount, status, payment_status, payment_method, special_requests, guest_details, admin_notes,
       created_at, updated_at
FROM bookings
