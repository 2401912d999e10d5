-- Symbol-days whose staged candles mix intervals: the intervals by candle length
-- (1m 3m 5m 15m 1h 4h 1d, others last by text), candles, all volume and 1m volume.
WITH staged AS (
    SELECT json_extract_string(data, '$.symbol') AS symbol,
           json_extract_string(data, '$.interval') AS interval,
           CAST(json_extract_string(data, '$.open_time') AS TIMESTAMP) AS open_time,
           CAST(json_extract_string(data, '$.volume') AS DECIMAL(20, 8)) AS volume,
           process_at
    FROM raw_klines
),
ranked AS (
    SELECT *, CAST(open_time AS DATE) AS trade_date,
           CASE interval WHEN '1m' THEN 0 WHEN '3m' THEN 1 WHEN '5m' THEN 2 WHEN '15m' THEN 3
                         WHEN '1h' THEN 4 WHEN '4h' THEN 5 WHEN '1d' THEN 6 ELSE 7 END AS r
    FROM staged
    WHERE symbol IS NOT NULL AND interval IS NOT NULL AND open_time IS NOT NULL
)
SELECT symbol, trade_date,
       list_sort(list_distinct(list({'r': r, 'i': interval}))).apply(lambda s: s.i) AS intervals,
       CAST(count(*) AS BIGINT) AS candles_count,
       CAST(sum(volume) AS DECIMAL(30, 8)) AS total_volume,
       CAST(sum(volume) FILTER (WHERE interval = '1m') AS DECIMAL(30, 8)) AS volume_1m
FROM ranked
GROUP BY symbol, trade_date
HAVING count(DISTINCT interval) > 1
