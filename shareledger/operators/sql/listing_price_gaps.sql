-- Stocks whose current converted prices differ between exchanges.
WITH cur AS (SELECT stock_id, stock_ex_id, arg_max(price, time_start) AS price
             FROM stock_price WHERE time_end IS NULL GROUP BY 1, 2),
p AS (SELECT l.stock_id, CAST(cur.price * cv.exchange_rate AS DECIMAL(31, 8)) AS price_base
      FROM stock_listing l
      JOIN cur USING (stock_id, stock_ex_id)
      JOIN stock_exchange se ON se.stock_ex_id = l.stock_ex_id
      JOIN conversion cv ON cv.from_currency_id = se.currency_id AND cv.to_currency_id = 1)
SELECT stock_id, count(*) AS listings, min(price_base) AS min_price_base, max(price_base) AS max_price_base,
       CAST(max(price_base) AS DOUBLE) / CAST(min(price_base) AS DOUBLE) AS gap_ratio
FROM p WHERE price_base > 0 GROUP BY stock_id HAVING count(*) >= 2
