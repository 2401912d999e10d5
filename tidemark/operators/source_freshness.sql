-- Age in whole elapsed seconds of the newest load of each raw table at 2025-04-01 00:00,
-- graded pass, warn after 12 hours and error after 24 hours or when empty.
WITH newest AS (
    SELECT 'raw_klines' AS table_name, max(process_at) AS max_process_at FROM raw_klines
    UNION ALL
    SELECT 'raw_news', max(process_at) FROM raw_news
),
aged AS (
    SELECT table_name, max_process_at,
           CAST((epoch_us(TIMESTAMP '2025-04-01 00:00:00') - epoch_us(max_process_at)) // 1000000 AS BIGINT) AS age_seconds
    FROM newest
)
SELECT table_name, max_process_at, age_seconds,
       CASE WHEN max_process_at IS NULL THEN 'error'
            WHEN age_seconds > 24 * 3600 THEN 'error'
            WHEN age_seconds > 12 * 3600 THEN 'warn'
            ELSE 'pass' END AS status
FROM aged
