-- Dense new shareholder ids for add-person and add-company requests, in request order.
SELECT request_id,
       (SELECT coalesce(max(shareholder_id), 0) FROM shareholder) + row_number() OVER (ORDER BY request_id) AS shareholder_id
FROM change_requests WHERE kind IN ('add_direct_holder', 'add_company')
