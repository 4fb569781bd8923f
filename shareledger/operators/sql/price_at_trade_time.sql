-- Each priced exchange trade against the listing price valid when it happened.
WITH t AS (SELECT DISTINCT * FROM trade WHERE stock_ex_id IS NOT NULL AND price_total IS NOT NULL AND shares > 0),
v AS (SELECT t.trade_id, arg_max(p.price, p.time_start) AS listed_price
      FROM t JOIN stock_price p ON p.stock_id = t.stock_id AND p.stock_ex_id = t.stock_ex_id
       AND p.time_start <= t.transaction_time AND (p.time_end IS NULL OR t.transaction_time < p.time_end)
      GROUP BY t.trade_id)
SELECT t.trade_id, t.stock_id, t.stock_ex_id, CAST(t.price_total AS DOUBLE) / CAST(t.shares AS DOUBLE) AS trade_price,
       v.listed_price,
       CASE WHEN v.listed_price <> 0
            THEN CAST(t.price_total AS DOUBLE) / CAST(t.shares AS DOUBLE) / CAST(v.listed_price AS DOUBLE) END AS ratio
FROM t LEFT JOIN v USING (trade_id)
