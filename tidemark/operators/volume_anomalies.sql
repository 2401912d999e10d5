-- Day-bucket row counts of the staged candles and news, the daily bars and the
-- enriched news, scored against the previous up to 14 buckets (at least 7):
-- z = (count - mean) / sample stddev, anomalous when |z| > 3 or, with zero
-- deviation, when the count differs from the mean.  Empty days count 0.
WITH buckets AS (
    SELECT 'stg_candles' AS table_name,
           CAST(CAST(json_extract_string(data, '$.open_time') AS TIMESTAMP) AS DATE) AS bucket
    FROM raw_klines
    UNION ALL
    SELECT 'stg_news', CAST(CAST(json_extract_string(data, '$.pub_date') AS TIMESTAMP) AS DATE)
    FROM raw_news
    UNION ALL
    SELECT 'news_enriched', CAST(CAST(json_extract_string(data, '$.pub_date') AS TIMESTAMP) AS DATE)
    FROM raw_news
    UNION ALL
    SELECT 'daily_ohlcv', trade_date
    FROM (SELECT DISTINCT json_extract_string(data, '$.symbol') AS symbol,
                 CAST(CAST(json_extract_string(data, '$.open_time') AS TIMESTAMP) AS DATE) AS trade_date
          FROM raw_klines) AS days
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
),
counts AS (
    SELECT table_name, bucket, count(*) AS row_count
    FROM buckets WHERE bucket IS NOT NULL GROUP BY 1, 2
),
spine AS (
    SELECT table_name, CAST(unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 DAY)) AS DATE) AS bucket
    FROM counts GROUP BY 1
),
series AS (
    SELECT s.table_name, s.bucket, CAST(coalesce(c.row_count, 0) AS BIGINT) AS row_count
    FROM spine AS s LEFT JOIN counts AS c USING (table_name, bucket)
),
scored AS (
    SELECT *,
           count(row_count) OVER w AS n,
           avg(row_count) OVER w AS baseline_mean,
           stddev_samp(row_count) OVER w AS baseline_stddev
    FROM series
    WINDOW w AS (PARTITION BY table_name ORDER BY bucket ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT table_name, bucket, row_count,
       CAST(baseline_mean AS DOUBLE) AS baseline_mean,
       CAST(baseline_stddev AS DOUBLE) AS baseline_stddev,
       CASE WHEN baseline_stddev <> 0 THEN (row_count - baseline_mean) / baseline_stddev END AS z_score,
       CASE WHEN baseline_stddev = 0 THEN row_count <> baseline_mean
            ELSE abs((row_count - baseline_mean) / baseline_stddev) > 3 END AS is_anomaly
FROM scored
WHERE n >= 7
