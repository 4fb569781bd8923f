-- Monthly issuance, buybacks and running outstanding per stock.
WITH t AS (SELECT DISTINCT trade_id, stock_id, transaction_time, shares, buyer_id, seller_id FROM trade),
m AS (SELECT t.stock_id, CAST(date_trunc('month', t.transaction_time) AS DATE) AS month,
             coalesce(sum(t.shares) FILTER (WHERE t.seller_id = c.company_id), 0) AS issued,
             coalesce(sum(t.shares) FILTER (WHERE t.buyer_id = c.company_id), 0) AS bought_back
      FROM t JOIN company c ON c.stock_id = t.stock_id
      WHERE t.seller_id = c.company_id OR t.buyer_id = c.company_id
      GROUP BY 1, 2)
SELECT stock_id, month, CAST(issued AS DECIMAL(30, 6)) AS issued, CAST(bought_back AS DECIMAL(30, 6)) AS bought_back,
       CAST(sum(issued - bought_back) OVER (PARTITION BY stock_id ORDER BY month) AS DECIMAL(30, 6)) AS outstanding
FROM m
