-- Stock declarations: new stock ids for companies without one, first request per company.
WITH r AS (SELECT * FROM change_requests WHERE kind = 'declare_stock'),
cm AS (SELECT r.request_id, count(c.company_id) AS n, min(c.company_id) AS cid
       FROM r LEFT JOIN company c ON c.name = r.company_name GROUP BY 1),
cur AS (SELECT r.request_id, CASE WHEN count(cu.currency_id) = 1 THEN min(cu.currency_id) END AS currency_id
        FROM r LEFT JOIN currency cu ON cu.name = r.currency_name GROUP BY 1),
v AS (SELECT r.request_id,
             CASE WHEN cm.n = 0 THEN 'unknown_company' WHEN cm.n > 1 THEN 'ambiguous_company' END AS reason,
             CASE WHEN cm.n = 1 THEN cm.cid END AS company_id, cur.currency_id
      FROM r JOIN cm USING (request_id) JOIN cur USING (request_id)),
ok AS (SELECT v.*, co.stock_id IS NOT NULL AS has_stock,
              row_number() OVER (PARTITION BY v.company_id ORDER BY v.request_id) AS k
       FROM v JOIN company co ON co.company_id = v.company_id WHERE v.reason IS NULL),
d AS (SELECT request_id, (SELECT coalesce(max(stock_id), 0) FROM company) + row_number() OVER (ORDER BY request_id) AS stock_id
      FROM ok WHERE NOT has_stock AND k = 1)
SELECT v.request_id,
       CASE WHEN v.reason IS NOT NULL THEN 'rejected' WHEN d.request_id IS NOT NULL THEN 'declared' ELSE 'no_op' END AS status,
       v.reason, v.company_id, d.stock_id, CASE WHEN d.request_id IS NOT NULL THEN v.currency_id END AS currency_id
FROM v LEFT JOIN d USING (request_id)
