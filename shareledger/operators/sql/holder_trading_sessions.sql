-- Runs of each holder's trades with gaps of at most 30 minutes.
WITH t AS (SELECT DISTINCT trade_id, transaction_time, buyer_id, seller_id FROM trade),
e AS (SELECT buyer_id AS holder_id, trade_id, transaction_time FROM t WHERE buyer_id IS NOT NULL
      UNION SELECT seller_id, trade_id, transaction_time FROM t WHERE seller_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(transaction_time) OVER w IS NULL
                       OR epoch_us(transaction_time) - epoch_us(lag(transaction_time) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS new_session
      FROM e WINDOW w AS (PARTITION BY holder_id ORDER BY transaction_time, trade_id)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY holder_id ORDER BY transaction_time, trade_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT holder_id, min(transaction_time) AS session_start, max(transaction_time) AS session_end, count(*) AS trades
FROM s GROUP BY holder_id, sid
