-- Long and short holders per stock.
WITH t AS (SELECT DISTINCT trade_id, stock_id, shares, buyer_id, seller_id FROM trade),
legs AS (SELECT buyer_id AS holder_id, stock_id, shares AS s FROM t WHERE buyer_id IS NOT NULL
         UNION ALL SELECT seller_id, stock_id, -shares FROM t WHERE seller_id IS NOT NULL),
net AS (SELECT holder_id, stock_id, sum(s) AS net FROM legs GROUP BY 1, 2 HAVING sum(s) <> 0),
pos AS (SELECT n.holder_id AS shareholder_id, sh.type, n.stock_id,
               CASE WHEN n.holder_id = c.company_id THEN NULL ELSE CAST(n.net AS DECIMAL(20, 6)) END AS shares
        FROM net n JOIN shareholder sh ON sh.shareholder_id = n.holder_id JOIN company c ON c.stock_id = n.stock_id)
SELECT stock_id, count(*) FILTER (WHERE shares > 0) AS long_holders, count(*) FILTER (WHERE shares < 0) AS short_holders,
       CAST(coalesce(sum(shares) FILTER (WHERE shares > 0), 0) AS DECIMAL(30, 6)) AS long_shares
FROM pos WHERE shares IS NOT NULL GROUP BY stock_id
