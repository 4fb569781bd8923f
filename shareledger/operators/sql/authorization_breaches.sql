-- Issuer sales leaving outstanding above the authorization valid then, or without one.
WITH t AS (SELECT DISTINCT trade_id, stock_id, transaction_time, shares, buyer_id, seller_id FROM trade),
own AS (SELECT t.*, c.company_id,
               sum(CASE WHEN t.seller_id = c.company_id THEN t.shares ELSE 0 END
                   - CASE WHEN t.buyer_id = c.company_id THEN t.shares ELSE 0 END)
                 OVER (PARTITION BY t.stock_id ORDER BY t.transaction_time, t.trade_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS outstanding_after
        FROM t JOIN company c ON c.stock_id = t.stock_id
        WHERE t.seller_id = c.company_id OR t.buyer_id = c.company_id),
s AS (SELECT o.trade_id, o.stock_id, o.transaction_time, CAST(o.outstanding_after AS DECIMAL(30, 6)) AS outstanding_after,
             (SELECT max(a.authorized) FROM shares_authorized a
              WHERE a.stock_id = o.stock_id AND a.time_start <= o.transaction_time
                AND (a.time_end IS NULL OR o.transaction_time < a.time_end)) AS authorized
      FROM own o WHERE o.seller_id = o.company_id)
SELECT * FROM s WHERE authorized IS NULL OR outstanding_after > authorized
