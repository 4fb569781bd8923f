-- Monthly trades, shares and value per exchange, locally and in currency 1.
WITH t AS (SELECT DISTINCT * FROM trade),
m AS (SELECT t.stock_ex_id, CAST(date_trunc('month', t.transaction_time) AS DATE) AS month, count(*) AS trades,
             CAST(sum(t.shares) AS DECIMAL(30, 6)) AS shares, CAST(sum(t.price_total) AS DECIMAL(28, 2)) AS value
      FROM t JOIN stock_exchange se ON se.stock_ex_id = t.stock_ex_id GROUP BY 1, 2)
SELECT m.stock_ex_id, m.month, m.trades, m.shares, m.value,
       CAST(CAST(m.value AS DECIMAL(26, 2)) * CAST(cv.exchange_rate AS DECIMAL(11, 6)) AS DECIMAL(38, 8)) AS value_base
FROM m JOIN stock_exchange se ON se.stock_ex_id = m.stock_ex_id
LEFT JOIN conversion cv ON cv.from_currency_id = se.currency_id AND cv.to_currency_id = 1
