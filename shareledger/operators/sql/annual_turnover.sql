-- Yearly exchange volume per stock against outstanding shares at year end.
WITH t AS (SELECT DISTINCT trade_id, stock_id, stock_ex_id, transaction_time, shares, buyer_id, seller_id FROM trade),
vol AS (SELECT t.stock_id, year(t.transaction_time) AS year, sum(t.shares) AS volume
        FROM t WHERE t.stock_ex_id IS NOT NULL AND t.stock_id IN (SELECT stock_id FROM company WHERE stock_id IS NOT NULL)
        GROUP BY 1, 2)
SELECT v.stock_id, CAST(v.year AS INTEGER) AS year, CAST(v.volume AS DECIMAL(30, 6)) AS volume,
       CAST(o.outstanding AS DECIMAL(30, 6)) AS outstanding,
       CASE WHEN o.outstanding > 0 THEN CAST(v.volume AS DOUBLE) / CAST(o.outstanding AS DOUBLE) END AS turnover
FROM vol v
JOIN LATERAL (
  SELECT coalesce(sum(CASE WHEN t.seller_id = c.company_id THEN t.shares ELSE 0 END), 0)
       - coalesce(sum(CASE WHEN t.buyer_id = c.company_id THEN t.shares ELSE 0 END), 0) AS outstanding
  FROM company c LEFT JOIN t ON t.stock_id = c.stock_id AND year(t.transaction_time) <= v.year
  WHERE c.stock_id = v.stock_id) o ON TRUE
