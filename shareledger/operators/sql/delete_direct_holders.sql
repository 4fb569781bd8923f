-- Persons removed by exact first and last name, with the lowest matching request.
SELECT d.direct_holder_id, min(r.request_id) AS request_id
FROM direct_holder d
JOIN change_requests r ON r.kind = 'delete_direct_holder' AND r.first_name = d.first_name AND r.last_name = d.last_name
WHERE r.first_name <> '' AND r.last_name <> ''
GROUP BY d.direct_holder_id
