-- The daily table after every load of raw candles is applied in process_at order:
-- load k recomputes the days on or after (the latest bar day of the loads before
-- it) minus one day from all candles loaded so far; older days keep their bars.
-- So a day's bar counts the candles up to the last load whose lookback reached it.
WITH staged AS (
    SELECT id AS binance_id,
           json_extract_string(data, '$.symbol') AS symbol,
           CAST(json_extract_string(data, '$.open_time') AS TIMESTAMP) AS open_time,
           CAST(json_extract_string(data, '$.close_time') AS TIMESTAMP) AS close_time,
           CAST(json_extract_string(data, '$.open') AS DECIMAL(20, 8)) AS open_price,
           CAST(json_extract_string(data, '$.high') AS DECIMAL(20, 8)) AS high_price,
           CAST(json_extract_string(data, '$.low') AS DECIMAL(20, 8)) AS low_price,
           CAST(json_extract_string(data, '$.close') AS DECIMAL(20, 8)) AS close_price,
           CAST(json_extract_string(data, '$.volume') AS DECIMAL(20, 8)) AS volume,
           CAST(json_extract_string(data, '$.quote_asset_volume') AS DECIMAL(20, 8)) AS quote_asset_volume,
           CAST(json_extract_string(data, '$.number_of_trades') AS INTEGER) AS number_of_trades,
           process_at
    FROM raw_klines
),
valid AS (SELECT * FROM staged WHERE symbol IS NOT NULL AND open_time IS NOT NULL),
loads AS (SELECT process_at AS p, max(CAST(open_time AS DATE)) AS day_max FROM valid GROUP BY 1),
marks AS (
    SELECT p, max(day_max) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM loads
),
days AS (SELECT DISTINCT CAST(open_time AS DATE) AS d FROM valid),
cutoffs AS (
    SELECT d, max(p) AS cutoff
    FROM days JOIN marks ON m IS NULL OR d >= m - INTERVAL 1 DAY
    GROUP BY d
),
counted AS (
    SELECT s.* FROM staged AS s JOIN cutoffs AS c ON CAST(s.open_time AS DATE) = c.d
    WHERE s.process_at <= c.cutoff
),
bars AS (
    SELECT symbol,
           CAST(open_time AS DATE) AS trade_date,
           arg_min(open_price, {'t': open_time, 'c': close_time, 'i': binance_id}) AS daily_open,
           max(high_price) AS daily_high,
           min(low_price) AS daily_low,
           arg_max(close_price, {'t': open_time, 'c': close_time, 'i': binance_id}) AS daily_close,
           CAST(sum(volume) AS DECIMAL(30, 8)) AS daily_volume,
           CAST(sum(quote_asset_volume) AS DECIMAL(30, 8)) AS daily_quote_volume,
           CAST(sum(number_of_trades) AS BIGINT) AS daily_trades_count,
           CAST(count(*) AS BIGINT) AS candles_count
    FROM counted
    GROUP BY 1, 2
),
scaled AS (
    SELECT *,
           CAST((daily_close - daily_open) * 100000000 AS HUGEINT) AS n,
           CAST(daily_open * 100000000 AS HUGEINT) AS d
    FROM bars
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
)
SELECT symbol, trade_date, daily_open, daily_high, daily_low, daily_close,
       daily_volume, daily_quote_volume, daily_trades_count, candles_count,
       CASE WHEN d <> 0 THEN
           CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) * 10000 + abs(d)) // (2 * abs(d))) AS DECIMAL(28, 0))
                * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(28, 2))
       END AS price_change_pct,
       CAST(daily_close - daily_open AS DECIMAL(22, 8)) AS price_change_abs
FROM scaled
