-- Volume-weighted price per listing and day.
WITH t AS (SELECT DISTINCT * FROM trade WHERE stock_ex_id IS NOT NULL AND price_total IS NOT NULL AND shares > 0)
SELECT stock_id, stock_ex_id, CAST(transaction_time AS DATE) AS day, count(*) AS trades,
       CAST(sum(shares) AS DECIMAL(30, 6)) AS shares,
       CAST(sum(price_total) AS DOUBLE) / CAST(sum(shares) AS DOUBLE) AS vwap
FROM t GROUP BY 1, 2, 3
