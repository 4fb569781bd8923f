-- Every company with a stock and each of its stock's trades; NULLs for never-traded stocks.
WITH t AS (SELECT DISTINCT trade_id, stock_id, shares, stock_ex_id FROM trade)
SELECT c.company_id, c.name, c.stock_id, t.trade_id, t.shares, t.stock_ex_id
FROM company c LEFT JOIN t ON t.stock_id = c.stock_id
WHERE c.stock_id IS NOT NULL
