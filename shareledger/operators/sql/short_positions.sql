-- Negative positions with holder and issuer names.
WITH t AS (SELECT DISTINCT trade_id, stock_id, shares, buyer_id, seller_id FROM trade),
legs AS (SELECT buyer_id AS holder_id, stock_id, shares AS s FROM t WHERE buyer_id IS NOT NULL
         UNION ALL SELECT seller_id, stock_id, -shares FROM t WHERE seller_id IS NOT NULL),
net AS (SELECT holder_id, stock_id, sum(s) AS net FROM legs GROUP BY 1, 2)
SELECT n.holder_id AS shareholder_id, sh.type,
       CASE WHEN sh.type = 'Company' THEN hc.name
            WHEN d.direct_holder_id IS NOT NULL THEN coalesce(d.first_name, '') || ' ' || coalesce(d.last_name, '')
       END AS holder_name,
       n.stock_id, c.name AS company_name, CAST(n.net AS DECIMAL(20, 6)) AS shares
FROM net n
JOIN shareholder sh ON sh.shareholder_id = n.holder_id
JOIN company c ON c.stock_id = n.stock_id
LEFT JOIN company hc ON hc.company_id = n.holder_id
LEFT JOIN direct_holder d ON d.direct_holder_id = n.holder_id
WHERE n.net < 0 AND n.holder_id <> c.company_id
