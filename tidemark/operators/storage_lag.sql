-- Per symbol and candle day: candles, mean and largest whole seconds (toward zero)
-- from close to storage, candles stored before closing, and candles stored on or
-- after the day's end plus one day (outside the daily table's one-day lookback).
WITH lagged AS (
    SELECT symbol, open_time, close_time, created_at,
           epoch_us(created_at) - epoch_us(close_time) AS lag_us
    FROM kline_docs
    WHERE symbol IS NOT NULL AND open_time IS NOT NULL
)
SELECT symbol, CAST(open_time AS DATE) AS trade_date,
       CAST(count(*) AS BIGINT) AS candles,
       avg(CAST(sign(lag_us) * (abs(lag_us) // 1000000) AS DOUBLE)) AS avg_lag_seconds,
       CAST(max(sign(lag_us) * (abs(lag_us) // 1000000)) AS BIGINT) AS max_lag_seconds,
       CAST(count(*) FILTER (WHERE created_at < close_time) AS BIGINT) AS stored_while_open,
       CAST(count(*) FILTER (WHERE created_at >= CAST(CAST(open_time AS DATE) + INTERVAL 2 DAY AS TIMESTAMP))
            AS BIGINT) AS stored_after_lookback
FROM lagged
GROUP BY 1, 2
