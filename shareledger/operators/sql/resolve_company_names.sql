-- Number of companies carrying each requested name, and the id when exactly one does.
SELECT r.request_id, count(c.company_id) AS match_count,
       CASE WHEN count(c.company_id) = 1 THEN min(c.company_id) END AS company_id
FROM change_requests r LEFT JOIN company c ON c.name = r.company_name
WHERE r.company_name IS NOT NULL
GROUP BY r.request_id
