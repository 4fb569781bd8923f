-- Per stock and day: trades, shares and shares on exchanges.
WITH t AS (SELECT DISTINCT * FROM trade)
SELECT stock_id, CAST(transaction_time AS DATE) AS day, count(*) AS trades,
       CAST(sum(shares) AS DECIMAL(30, 6)) AS shares,
       CAST(coalesce(sum(shares) FILTER (WHERE stock_ex_id IS NOT NULL), 0) AS DECIMAL(30, 6)) AS exchange_shares
FROM t GROUP BY 1, 2
