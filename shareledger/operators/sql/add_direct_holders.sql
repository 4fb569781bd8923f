-- New persons numbered after the highest shareholder id, in request order.
SELECT request_id,
       (SELECT coalesce(max(shareholder_id), 0) FROM shareholder) + row_number() OVER (ORDER BY request_id) AS shareholder_id,
       nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name
FROM change_requests WHERE kind = 'add_direct_holder'
