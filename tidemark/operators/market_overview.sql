-- Each symbol's latest daily bar with the 7- and 30-row moving averages of the
-- close, the 7-row sample deviation of the day's change, and the trend label
-- (comparing unrounded averages).  Averages are rounded half away from zero to
-- two places in exact integers; the daily bars are those of daily_ohlcv.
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
),
framed AS (
    SELECT symbol, trade_date, daily_close, daily_volume, daily_trades_count, price_change_pct,
           sum(daily_close) OVER w7 AS s7, count(daily_close) OVER w7 AS c7,
           sum(daily_close) OVER w30 AS s30, count(daily_close) OVER w30 AS c30,
           stddev_samp(CAST(price_change_pct AS DOUBLE)) OVER w7 AS sd7,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rn
    FROM daily
    WINDOW w7 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w30 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
),
latest AS (SELECT * FROM framed WHERE rn = 1)
SELECT symbol,
       trade_date AS last_update_date,
       daily_close AS current_price,
       daily_volume AS volume_24h,
       daily_trades_count AS trades_24h,
       price_change_pct AS daily_change_pct,
       CAST(CAST(sign(s7) * ((2 * abs(CAST(s7 * 100000000 AS HUGEINT)) * 100 + c7 * 100000000)
                 // (2 * c7 * 100000000)) AS DECIMAL(28, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(15, 2)) AS ma_7d,
       CAST(CAST(sign(s30) * ((2 * abs(CAST(s30 * 100000000 AS HUGEINT)) * 100 + c30 * 100000000)
                 // (2 * c30 * 100000000)) AS DECIMAL(28, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(15, 2)) AS ma_30d,
       CAST(round(sd7, 2) AS DECIMAL(15, 2)) AS volatility_7d,
       CASE WHEN daily_close * c7 > s7 AND s7 * c30 > s30 * c7 THEN 'uptrend'
            WHEN daily_close * c7 < s7 AND s7 * c30 < s30 * c7 THEN 'downtrend'
            ELSE 'sideways' END AS trend_indicator
FROM latest
