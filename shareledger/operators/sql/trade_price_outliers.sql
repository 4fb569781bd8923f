-- Exchange trades priced more than ten times away from the listing-day lower median.
WITH t AS (SELECT DISTINCT * FROM trade WHERE stock_ex_id IS NOT NULL AND price_total IS NOT NULL AND shares > 0),
p AS (SELECT trade_id, stock_id, stock_ex_id, CAST(transaction_time AS DATE) AS day,
             CAST(price_total AS DOUBLE) / CAST(shares AS DOUBLE) AS per_share FROM t),
r AS (SELECT stock_id, stock_ex_id, day, quantile_disc(per_share, 0.5) AS reference FROM p GROUP BY 1, 2, 3)
SELECT p.trade_id, p.per_share, r.reference, p.per_share / r.reference AS ratio
FROM p JOIN r USING (stock_id, stock_ex_id, day)
WHERE p.per_share > 10 * r.reference OR p.per_share < r.reference / 10
