-- Listings by company and exchange name at a given price from midnight of the request.
WITH r AS (SELECT * FROM change_requests WHERE kind = 'list_stock_at_price'),
cm AS (SELECT r.request_id, count(c.company_id) AS n, min(c.company_id) AS cid
       FROM r LEFT JOIN company c ON c.name = r.company_name GROUP BY 1),
em AS (SELECT r.request_id, count(se.stock_ex_id) AS n, min(se.stock_ex_id) AS eid
       FROM r LEFT JOIN stock_exchange se ON se.name = r.exchange_name GROUP BY 1),
f AS (SELECT r.request_id, r.requested_at, r.price, cm.n AS cn, em.n AS en,
             CASE WHEN cm.n = 1 THEN co.stock_id END AS sid, CASE WHEN em.n = 1 THEN em.eid END AS eid
      FROM r JOIN cm USING (request_id) JOIN em USING (request_id)
      LEFT JOIN company co ON co.company_id = cm.cid AND cm.n = 1),
g AS (SELECT f.*,
             EXISTS (SELECT 1 FROM stock_listing l WHERE l.stock_id = f.sid AND l.stock_ex_id = f.eid) AS listed,
             EXISTS (SELECT 1 FROM f f2 WHERE f2.sid = f.sid AND f2.eid = f.eid AND f2.request_id < f.request_id) AS dup
      FROM f),
v AS (SELECT *, CASE WHEN cn = 0 THEN 'unknown_company' WHEN cn > 1 THEN 'ambiguous_company'
                     WHEN sid IS NULL THEN 'no_stock' WHEN en = 0 THEN 'unknown_exchange' WHEN en > 1 THEN 'ambiguous_exchange'
                     WHEN listed THEN 'already_listed' WHEN dup THEN 'duplicate_request'
                     WHEN price IS NULL THEN 'no_price' END AS reason FROM g)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN sid END AS stock_id, CASE WHEN reason IS NULL THEN eid END AS stock_ex_id,
       CASE WHEN reason IS NULL THEN price END AS price,
       CASE WHEN reason IS NULL THEN CAST(date_trunc('day', requested_at) AS TIMESTAMP) END AS time_start
FROM v
