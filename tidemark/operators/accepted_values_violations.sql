-- Values outside the four declared lists, with their row counts: staged candle
-- intervals, enriched sentiment, overview trends and impact agreement labels.
WITH overview AS (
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
),
impact AS (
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
    sentiment AS (
        WITH staged AS (
            SELECT CAST(CAST(json_extract_string(data, '$.pub_date') AS TIMESTAMP) AS DATE) AS news_date,
                   lower(json_extract_string(data, '$.title')) AS t
            FROM raw_news
        ),
        classified AS (
            SELECT news_date,
                   CASE
                       WHEN t LIKE '%bull%' OR t LIKE '%surge%' OR t LIKE '%rally%' OR t LIKE '%gain%'
                            OR t LIKE '%up%' OR t LIKE '%rise%' OR t LIKE '%positive%' THEN 'positive'
                       WHEN t LIKE '%bear%' OR t LIKE '%crash%' OR t LIKE '%fall%' OR t LIKE '%drop%'
                            OR t LIKE '%down%' OR t LIKE '%decline%' OR t LIKE '%negative%' THEN 'negative'
                       ELSE 'neutral'
                   END AS sentiment
            FROM staged
        ),
        totals AS (
            SELECT news_date,
                   CAST(count(*) AS BIGINT) AS news_count,
                   CAST(count(*) FILTER (WHERE sentiment = 'positive') AS BIGINT) AS total_positive,
                   CAST(count(*) FILTER (WHERE sentiment = 'negative') AS BIGINT) AS total_negative,
                   CAST(count(*) FILTER (WHERE sentiment = 'neutral') AS BIGINT) AS total_neutral
            FROM classified
            GROUP BY 1
        )
        SELECT news_date, news_count, total_positive, total_negative, total_neutral,
               total_positive - total_negative AS sentiment_score,
               CAST(CAST((2 * CAST(total_positive AS HUGEINT) * 10000 + news_count) // (2 * news_count)
                         AS DECIMAL(28, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(5, 2)) AS positive_ratio
        FROM totals
    ),
    joined AS (
        SELECT coalesce(d.trade_date, s.news_date) AS analysis_date,
               d.symbol,
               coalesce(s.news_count, 0) AS news_count,
               coalesce(s.total_positive, 0) AS positive_news,
               coalesce(s.total_negative, 0) AS negative_news,
               coalesce(s.sentiment_score, 0) AS sentiment_score,
               coalesce(s.positive_ratio, CAST(0 AS DECIMAL(5, 2))) AS positive_ratio,
               d.price_change_pct,
               d.daily_volume
        FROM daily AS d
        FULL OUTER JOIN (SELECT * FROM sentiment WHERE news_date IS NOT NULL) AS s
            ON d.trade_date = s.news_date
    )
    SELECT analysis_date, symbol,
           CAST(news_count AS BIGINT) AS news_count,
           CAST(positive_news AS BIGINT) AS positive_news,
           CAST(negative_news AS BIGINT) AS negative_news,
           CAST(sentiment_score AS BIGINT) AS sentiment_score,
           positive_ratio, price_change_pct, daily_volume,
           CASE WHEN sign(sentiment_score) * sign(price_change_pct) > 0 THEN 'positive_correlation'
                WHEN sign(sentiment_score) * sign(price_change_pct) < 0 THEN 'negative_correlation'
                ELSE 'no_correlation' END AS sentiment_price_correlation
    FROM joined
    WHERE analysis_date IS NOT NULL
),
checked AS (
    SELECT 'stg_candles' AS table_name, 'interval' AS column_name,
           json_extract_string(data, '$.interval') AS value,
           json_extract_string(data, '$.interval') IN ('1m', '5m', '15m', '1h', '4h', '1d') AS ok
    FROM raw_klines
    UNION ALL
    SELECT 'market_overview', 'trend_indicator', trend_indicator,
           trend_indicator IN ('uptrend', 'downtrend', 'sideways')
    FROM overview
    UNION ALL
    SELECT 'news_impact', 'sentiment_price_correlation', sentiment_price_correlation,
           sentiment_price_correlation IN ('positive_correlation', 'negative_correlation', 'no_correlation')
    FROM impact
)
SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS rows
FROM checked
WHERE value IS NOT NULL AND NOT ok
GROUP BY table_name, column_name, value
