-- Per shareholder: buys, sells, stocks traded, first and last trade.
WITH t AS (SELECT DISTINCT trade_id, stock_id, transaction_time, buyer_id, seller_id FROM trade),
legs AS (SELECT buyer_id AS holder_id, stock_id, transaction_time, 1 AS buy, 0 AS sell FROM t WHERE buyer_id IS NOT NULL
         UNION ALL
         SELECT seller_id, stock_id, transaction_time, 0, 1 FROM t WHERE seller_id IS NOT NULL),
a AS (SELECT holder_id, sum(buy) AS buys, sum(sell) AS sells, count(DISTINCT stock_id) AS stocks,
             min(transaction_time) AS first_trade_time, max(transaction_time) AS last_trade_time
      FROM legs GROUP BY holder_id)
SELECT s.shareholder_id, s.type, CAST(coalesce(a.buys, 0) AS BIGINT) AS buys, CAST(coalesce(a.sells, 0) AS BIGINT) AS sells,
       CAST(coalesce(a.stocks, 0) AS BIGINT) AS stocks, a.first_trade_time, a.last_trade_time
FROM shareholder s LEFT JOIN a ON a.holder_id = s.shareholder_id
