SELECT 'booking_requests' AS feed, count(*)::BIGINT AS rows_read, count(DISTINCT request_id)::BIGINT AS rows_written
FROM booking_requests
UNION ALL SELECT 'booking_changes', count(*), count(DISTINCT change_id) FROM booking_changes
UNION ALL SELECT 'entity_changes', count(*), count(DISTINCT change_id) FROM entity_changes
