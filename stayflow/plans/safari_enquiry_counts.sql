SELECT s.id, s.name, count(e.id)::BIGINT AS total_enquiries
FROM safari_types s LEFT JOIN safari_enquiries e ON e.safari_id = s.id
GROUP BY s.id, s.name
