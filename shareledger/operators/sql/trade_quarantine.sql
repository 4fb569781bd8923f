-- Distinct trades failing an ingest rule, with the first rule they break.
WITH t AS (SELECT DISTINCT * FROM trade),
v AS (SELECT t.trade_id,
             CASE WHEN t.shares <= 0 THEN 'non_positive_shares'
                  WHEN t.stock_id NOT IN (SELECT stock_id FROM company WHERE stock_id IS NOT NULL) THEN 'unknown_stock'
                  WHEN t.stock_ex_id IS NOT NULL AND t.stock_ex_id NOT IN (SELECT stock_ex_id FROM stock_exchange)
                    THEN 'unknown_exchange'
                  WHEN t.buyer_id IS NOT NULL AND t.buyer_id NOT IN (SELECT shareholder_id FROM shareholder) THEN 'unknown_buyer'
                  WHEN t.seller_id IS NOT NULL AND t.seller_id NOT IN (SELECT shareholder_id FROM shareholder) THEN 'unknown_seller'
             END AS reason
      FROM t)
SELECT trade_id, reason FROM v WHERE reason IS NOT NULL
