-- Total value in currency 1 of each shareholder's holdings.
WITH t AS (SELECT DISTINCT trade_id, stock_id, shares, buyer_id, seller_id FROM trade),
legs AS (SELECT buyer_id AS holder_id, stock_id, shares AS s FROM t WHERE buyer_id IS NOT NULL
         UNION ALL SELECT seller_id, stock_id, -shares FROM t WHERE seller_id IS NOT NULL),
net AS (SELECT holder_id, stock_id, sum(s) AS net FROM legs GROUP BY 1, 2 HAVING sum(s) <> 0),
pos AS (SELECT n.holder_id AS shareholder_id, sh.type, n.stock_id,
               CASE WHEN n.holder_id = c.company_id THEN NULL ELSE CAST(n.net AS DECIMAL(20, 6)) END AS shares
        FROM net n JOIN shareholder sh ON sh.shareholder_id = n.holder_id JOIN company c ON c.stock_id = n.stock_id),
ref AS (SELECT tr.stock_id,
               arg_max(CAST(tr.price_total AS DOUBLE) * CAST(cv.exchange_rate AS DOUBLE) / CAST(tr.shares AS DOUBLE),
                       (tr.transaction_time, tr.trade_id)) AS last_price_base
        FROM trade tr JOIN stock_exchange se ON se.stock_ex_id = tr.stock_ex_id
        JOIN conversion cv ON cv.from_currency_id = se.currency_id AND cv.to_currency_id = 1
        WHERE tr.shares > 0 AND tr.price_total IS NOT NULL GROUP BY tr.stock_id),
v AS (SELECT p.shareholder_id, CAST(p.shares AS DOUBLE) * ref.last_price_base AS value_base
      FROM pos p LEFT JOIN ref USING (stock_id) WHERE p.shares IS NOT NULL)
SELECT shareholder_id, count(*) AS positions, count(*) FILTER (WHERE value_base IS NULL) AS unvalued,
       coalesce(sum(value_base), 0.0) AS total_value_base
FROM v GROUP BY shareholder_id
