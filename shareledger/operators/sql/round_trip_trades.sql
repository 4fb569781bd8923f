-- Pairs of exchange trades reversing each other between the same two holders within a day.
WITH t AS (SELECT DISTINCT * FROM trade
           WHERE stock_ex_id IS NOT NULL AND buyer_id IS NOT NULL AND seller_id IS NOT NULL AND buyer_id <> seller_id)
SELECT f.trade_id AS first_trade_id, s.trade_id AS second_trade_id, f.stock_id, f.shares
FROM t f JOIN t s
  ON s.stock_id = f.stock_id AND s.shares = f.shares AND s.buyer_id = f.seller_id AND s.seller_id = f.buyer_id
WHERE s.transaction_time >= f.transaction_time
  AND s.transaction_time <= f.transaction_time + INTERVAL 24 HOUR
  AND (s.transaction_time > f.transaction_time OR f.trade_id < s.trade_id)
