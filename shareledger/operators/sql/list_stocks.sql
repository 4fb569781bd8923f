-- Listings with an opening price converted from the company's currency into the exchange's.
WITH r AS (SELECT * FROM change_requests WHERE kind = 'list_stock'),
f AS (SELECT r.request_id, r.stock_id, r.stock_ex_id, r.stock_symbol, c.stock_id AS known, c.starting_price,
             c.currency_id AS cfrom, se.stock_ex_id AS ex_known, cv.exchange_rate,
             EXISTS (SELECT 1 FROM stock_listing l WHERE l.stock_id = r.stock_id AND l.stock_ex_id = r.stock_ex_id) AS listed,
             EXISTS (SELECT 1 FROM r r2 WHERE r2.stock_id = r.stock_id AND r2.stock_ex_id = r.stock_ex_id
                     AND r2.request_id < r.request_id) AS dup
      FROM r LEFT JOIN company c ON c.stock_id = r.stock_id
      LEFT JOIN stock_exchange se ON se.stock_ex_id = r.stock_ex_id
      LEFT JOIN conversion cv ON cv.from_currency_id = c.currency_id AND cv.to_currency_id = se.currency_id),
v AS (SELECT *, CASE WHEN known IS NULL THEN 'unknown_stock' WHEN ex_known IS NULL THEN 'unknown_exchange'
                     WHEN listed THEN 'already_listed' WHEN dup THEN 'duplicate_request'
                     WHEN starting_price IS NULL OR cfrom IS NULL THEN 'no_price'
                     WHEN exchange_rate IS NULL THEN 'no_rate' END AS reason FROM f)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       stock_id, stock_ex_id, stock_symbol,
       CASE WHEN reason IS NULL THEN CAST(round(starting_price * exchange_rate, 2) AS DECIMAL(18, 2)) END AS price
FROM v
