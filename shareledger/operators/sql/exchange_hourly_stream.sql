-- Trades and shares per exchange and clock hour.
WITH t AS (SELECT DISTINCT * FROM trade WHERE stock_ex_id IS NOT NULL)
SELECT stock_ex_id, date_trunc('hour', transaction_time) AS window_start,
       date_trunc('hour', transaction_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS trades, CAST(sum(shares) AS DECIMAL(30, 6)) AS shares
FROM t GROUP BY 1, 2, 3
