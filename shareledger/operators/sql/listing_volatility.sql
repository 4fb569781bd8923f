-- Sample standard deviation of daily log returns of each listing's volume-weighted price.
WITH t AS (SELECT DISTINCT * FROM trade WHERE stock_ex_id IS NOT NULL AND price_total IS NOT NULL AND shares > 0),
v AS (SELECT stock_id, stock_ex_id, CAST(transaction_time AS DATE) AS day,
             CAST(sum(price_total) AS DOUBLE) / CAST(sum(shares) AS DOUBLE) AS vwap
      FROM t GROUP BY 1, 2, 3),
r AS (SELECT stock_id, stock_ex_id,
             ln(vwap / lag(vwap) OVER (PARTITION BY stock_id, stock_ex_id ORDER BY day)) AS ret FROM v)
SELECT stock_id, stock_ex_id, count(*) AS returns, stddev_samp(ret) AS volatility
FROM r WHERE ret IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
