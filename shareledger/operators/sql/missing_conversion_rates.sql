-- Currency pairs needed by listings or reporting without a conversion row.
WITH need AS (
  SELECT c.currency_id AS from_currency_id, se.currency_id AS to_currency_id, 'listing' AS needed_by, count(*) AS uses
  FROM stock_listing l JOIN company c ON c.stock_id = l.stock_id JOIN stock_exchange se ON se.stock_ex_id = l.stock_ex_id
  WHERE c.currency_id IS NOT NULL GROUP BY 1, 2
  UNION ALL
  SELECT se.currency_id, 1, 'reporting', count(*)
  FROM stock_exchange se WHERE se.stock_ex_id IN (SELECT stock_ex_id FROM trade) GROUP BY 1)
SELECT n.* FROM need n
WHERE NOT EXISTS (SELECT 1 FROM conversion cv
                  WHERE cv.from_currency_id = n.from_currency_id AND cv.to_currency_id = n.to_currency_id)
