-- Trades booked more than an hour after a later-dated trade had been booked.
WITH t AS (SELECT DISTINCT trade_id, transaction_time FROM trade),
p AS (SELECT trade_id, transaction_time,
             max(transaction_time) OVER (ORDER BY trade_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS prior_max_time FROM t)
SELECT trade_id, transaction_time, prior_max_time,
       (epoch_us(prior_max_time) - epoch_us(transaction_time)) / 1000000.0 AS lateness_seconds
FROM p WHERE (epoch_us(prior_max_time) - epoch_us(transaction_time)) / 1000000.0 > 3600
