-- Staged candles loaded after 2025-02-15 00:00 for days before (the latest candle
-- day loaded by then) minus one day: the one-day lookback never reaches them.
WITH staged AS (
    SELECT json_extract_string(data, '$.symbol') AS symbol,
           json_extract_string(data, '$.interval') AS interval,
           CAST(json_extract_string(data, '$.open_time') AS TIMESTAMP) AS open_time,
           CAST(json_extract_string(data, '$.volume') AS DECIMAL(20, 8)) AS volume,
           process_at
    FROM raw_klines
),
dated AS (
    SELECT *, CAST(open_time AS DATE) AS trade_date FROM staged
    WHERE symbol IS NOT NULL AND open_time IS NOT NULL
),
mark AS (
    SELECT max(trade_date) AS m FROM dated WHERE process_at <= TIMESTAMP '2025-02-15 00:00:00'
)
SELECT symbol, trade_date,
       CAST(count(*) AS BIGINT) AS missed_candles,
       CAST(sum(volume) AS DECIMAL(30, 8)) AS missed_volume,
       max(process_at) AS latest_process_at
FROM dated, mark
WHERE process_at > TIMESTAMP '2025-02-15 00:00:00' AND mark.m IS NOT NULL
  AND trade_date < mark.m - INTERVAL 1 DAY
GROUP BY symbol, trade_date
