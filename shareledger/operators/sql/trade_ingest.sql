-- Distinct trades passing every ingest rule, columns unchanged.
SELECT DISTINCT t.* FROM trade t
WHERE t.shares > 0
  AND t.stock_id IN (SELECT stock_id FROM company WHERE stock_id IS NOT NULL)
  AND (t.stock_ex_id IS NULL OR t.stock_ex_id IN (SELECT stock_ex_id FROM stock_exchange))
  AND (t.buyer_id IS NULL OR t.buyer_id IN (SELECT shareholder_id FROM shareholder))
  AND (t.seller_id IS NULL OR t.seller_id IN (SELECT shareholder_id FROM shareholder))
