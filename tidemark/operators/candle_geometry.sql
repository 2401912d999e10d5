-- Daily candlestick shapes per symbol from the daily bars (daily_ohlcv).
WITH daily AS (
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
               CAST(json_extract_string(data, '$.number_of_trades') AS INTEGER) AS number_of_trades
        FROM raw_klines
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
        FROM staged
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
)
SELECT symbol, trade_date,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS INTEGER) AS position,
       CASE WHEN daily_close >= daily_open THEN 'up' ELSE 'down' END AS direction,
       least(daily_open, daily_close) AS body_base,
       CAST(abs(daily_close - daily_open) AS DECIMAL(20, 8)) AS body_height,
       daily_low AS wick_low,
       daily_high AS wick_high,
       daily_volume AS volume
FROM daily
