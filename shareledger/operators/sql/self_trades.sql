-- Trades whose buyer is also the seller.
SELECT DISTINCT trade_id, stock_id, buyer_id AS holder_id, shares, stock_ex_id, transaction_time
FROM trade WHERE buyer_id = seller_id
