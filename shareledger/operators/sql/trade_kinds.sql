-- Every trade labelled self, issuance, buyback, market or private.
WITH t AS (SELECT DISTINCT trade_id, stock_id, stock_ex_id, buyer_id, seller_id FROM trade)
SELECT t.trade_id, t.stock_id, c.company_id AS issuer_id,
       CASE WHEN t.buyer_id = t.seller_id THEN 'self'
            WHEN t.seller_id = c.company_id THEN 'issuance'
            WHEN t.buyer_id = c.company_id THEN 'buyback'
            WHEN t.stock_ex_id IS NOT NULL THEN 'market'
            ELSE 'private' END AS kind
FROM t LEFT JOIN company c ON c.stock_id = t.stock_id
