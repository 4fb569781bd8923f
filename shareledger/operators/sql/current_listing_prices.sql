-- Current price of every listing and its value in currency 1.
WITH cur AS (SELECT stock_id, stock_ex_id, arg_max(price, time_start) AS price, max(time_start) AS time_start
             FROM stock_price WHERE time_end IS NULL GROUP BY 1, 2)
SELECT l.stock_id, l.stock_ex_id, l.stock_symbol, cur.price, cur.time_start,
       CAST(cur.price * cv.exchange_rate AS DECIMAL(31, 8)) AS price_base
FROM stock_listing l
LEFT JOIN cur USING (stock_id, stock_ex_id)
LEFT JOIN stock_exchange se ON se.stock_ex_id = l.stock_ex_id
LEFT JOIN conversion cv ON cv.from_currency_id = se.currency_id AND cv.to_currency_id = 1
