-- New companies with their place found by exact city and country.
WITH r AS (SELECT request_id, name, nullif(city, '') AS city, nullif(country, '') AS country
           FROM change_requests WHERE kind = 'add_company'),
m AS (SELECT r.request_id, count(p.place_id) AS n, min(p.place_id) AS pid
      FROM r LEFT JOIN place p ON p.city = r.city AND p.country = r.country GROUP BY r.request_id),
v AS (SELECT r.*, CASE WHEN m.n >= 2 THEN 'ambiguous_place' END AS reason, CASE WHEN m.n = 1 THEN m.pid END AS place_id
      FROM r JOIN m USING (request_id)),
a AS (SELECT request_id,
             (SELECT coalesce(max(shareholder_id), 0) FROM shareholder) + row_number() OVER (ORDER BY request_id) AS company_id
      FROM v WHERE reason IS NULL)
SELECT v.request_id, CASE WHEN v.reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, v.reason, a.company_id,
       v.name, CASE WHEN v.reason IS NULL THEN v.place_id END AS place_id
FROM v LEFT JOIN a USING (request_id)
