-- Listings without a trade on their exchange during the ledger's last 365 days.
WITH last AS (SELECT stock_id, stock_ex_id, max(transaction_time) AS last_trade_time
              FROM trade WHERE stock_ex_id IS NOT NULL GROUP BY 1, 2)
SELECT l.stock_id, l.stock_ex_id, l.stock_symbol, last.last_trade_time
FROM stock_listing l LEFT JOIN last USING (stock_id, stock_ex_id)
WHERE last.last_trade_time IS NULL
   OR last.last_trade_time < (SELECT max(transaction_time) FROM trade) - INTERVAL 365 DAY
