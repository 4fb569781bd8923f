-- Violation counts of each key, reference and version rule.
WITH t AS (SELECT DISTINCT * FROM trade),
stocks AS (SELECT DISTINCT stock_id FROM company WHERE stock_id IS NOT NULL),
open_auth AS (SELECT * FROM shares_authorized WHERE time_end IS NULL)
SELECT 'trade' AS table_name, 'repeated_trade_id' AS rule,
       (SELECT count(*) FROM (SELECT trade_id FROM trade GROUP BY trade_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'trade', 'unknown_stock', (SELECT count(*) FROM t WHERE stock_id NOT IN (SELECT stock_id FROM stocks))
UNION ALL SELECT 'trade', 'unknown_exchange',
       (SELECT count(*) FROM t WHERE stock_ex_id IS NOT NULL AND stock_ex_id NOT IN (SELECT stock_ex_id FROM stock_exchange))
UNION ALL SELECT 'trade', 'unknown_party',
       (SELECT count(*) FROM t WHERE (buyer_id IS NOT NULL AND buyer_id NOT IN (SELECT shareholder_id FROM shareholder))
                                 OR (seller_id IS NOT NULL AND seller_id NOT IN (SELECT shareholder_id FROM shareholder)))
UNION ALL SELECT 'trade', 'unlisted_exchange',
       (SELECT count(*) FROM t WHERE stock_ex_id IN (SELECT stock_ex_id FROM stock_exchange)
          AND NOT EXISTS (SELECT 1 FROM stock_listing l WHERE l.stock_id = t.stock_id AND l.stock_ex_id = t.stock_ex_id))
UNION ALL SELECT 'trade', 'non_positive_shares', (SELECT count(*) FROM t WHERE shares <= 0)
UNION ALL SELECT 'shares_authorized', 'multiple_open',
       (SELECT count(*) FROM (SELECT stock_id FROM open_auth GROUP BY stock_id HAVING count(*) > 1))
UNION ALL SELECT 'shares_authorized', 'missing_open',
       (SELECT count(*) FROM stocks WHERE stock_id NOT IN (SELECT stock_id FROM open_auth))
UNION ALL SELECT 'stock_price', 'multiple_open',
       (SELECT count(*) FROM (SELECT stock_id, stock_ex_id FROM stock_price WHERE time_end IS NULL
                              GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'company', 'duplicate_name',
       (SELECT count(*) FROM (SELECT name FROM company GROUP BY name HAVING count(*) > 1))
UNION ALL SELECT 'shareholder', 'missing_subtype',
       (SELECT count(*) FROM shareholder s
        WHERE NOT (s.type = 'Company' AND s.shareholder_id IN (SELECT company_id FROM company))
          AND NOT (s.type = 'Direct_Holder' AND s.shareholder_id IN (SELECT direct_holder_id FROM direct_holder)))
UNION ALL SELECT 'place', 'duplicate_place',
       (SELECT count(*) FROM (SELECT city, country FROM place GROUP BY 1, 2 HAVING count(DISTINCT place_id) > 1))
