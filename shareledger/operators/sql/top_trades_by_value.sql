-- Trades of the greatest value in currency 1; all ties.
WITH v AS (
  SELECT t.trade_id, t.stock_id, CAST(t.price_total * cv.exchange_rate AS DECIMAL(31, 8)) AS us_price
  FROM trade t
  JOIN stock_exchange se ON se.stock_ex_id = t.stock_ex_id
  JOIN conversion cv ON cv.from_currency_id = se.currency_id AND cv.to_currency_id = 1
  WHERE t.price_total IS NOT NULL)
SELECT DISTINCT trade_id, stock_id, us_price FROM v WHERE us_price = (SELECT max(us_price) FROM v)
