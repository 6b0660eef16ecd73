SELECT DISTINCT request_id,
       CASE WHEN cottage_type IS NULL OR cottage_type = '' OR check_in IS NULL OR check_out IS NULL
                 OR adults IS NULL OR adults = 0 OR guest_details IS NULL OR guest_details = ''
                 OR total_amount IS NULL OR total_amount = 0
            THEN 'missing_field' END AS reject_reason
FROM booking_requests
