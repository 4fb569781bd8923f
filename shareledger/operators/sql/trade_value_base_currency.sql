-- Value of every priced trade on a known exchange in currency 1.
WITH t AS (SELECT DISTINCT * FROM trade WHERE price_total IS NOT NULL)
SELECT t.trade_id, t.stock_id, t.stock_ex_id, se.currency_id, t.price_total,
       CAST(t.price_total * cv.exchange_rate AS DECIMAL(31, 8)) AS value_base
FROM t JOIN stock_exchange se ON se.stock_ex_id = t.stock_ex_id
LEFT JOIN conversion cv ON cv.from_currency_id = se.currency_id AND cv.to_currency_id = 1
