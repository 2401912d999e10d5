-- Daily article counts per source (staged news, by publication day) and per
-- sentiment/source pair (enriched news), every value on every day of its table's
-- span with 0 when absent, scored against the previous up to 14 days (at least 7):
-- anomalous when |z| > 3 or, with zero deviation, when the count differs.
WITH enriched AS (
    WITH staged AS (
        SELECT id AS news_id, process_at,
               json_extract_string(data, '$.guid') AS guid,
               json_extract_string(data, '$.source') AS source,
               json_extract_string(data, '$.title') AS title,
               json_extract_string(data, '$.link') AS link,
               json_extract_string(data, '$.description') AS description,
               CAST(json_extract_string(data, '$.pub_date') AS TIMESTAMP) AS pub_date,
               CAST(json_extract(data, '$.categories') AS VARCHAR[]) AS categories,
               CAST(json_extract_string(data, '$.created_at') AS TIMESTAMP) AS created_at,
               lower(json_extract_string(data, '$.title')) AS t
        FROM raw_news
    )
    SELECT news_id, process_at, guid, source, title, link, description, pub_date, categories, created_at,
           CAST(pub_date AS DATE) AS pub_date_only,
           CAST(hour(pub_date) AS INTEGER) AS pub_hour,
           CAST(dayofweek(pub_date) AS INTEGER) AS pub_day_of_week,
           CAST(length(title) AS INTEGER) AS title_length,
           CAST(length(description) AS INTEGER) AS description_length,
           CAST(len(categories) AS INTEGER) AS categories_count,
               CASE
                   WHEN t LIKE '%bull%' OR t LIKE '%surge%' OR t LIKE '%rally%' OR t LIKE '%gain%'
                        OR t LIKE '%up%' OR t LIKE '%rise%' OR t LIKE '%positive%' THEN 'positive'
                   WHEN t LIKE '%bear%' OR t LIKE '%crash%' OR t LIKE '%fall%' OR t LIKE '%drop%'
                        OR t LIKE '%down%' OR t LIKE '%decline%' OR t LIKE '%negative%' THEN 'negative'
                   ELSE 'neutral'
               END AS sentiment
    FROM staged
),
rows_by_value AS (
    SELECT 'stg_news' AS table_name, source AS dimension_value, CAST(pub_date AS DATE) AS bucket
    FROM enriched
    UNION ALL
    SELECT 'news_enriched', coalesce(sentiment, 'null') || '/' || coalesce(source, 'null'), pub_date_only
    FROM enriched
),
counts AS (
    SELECT table_name, dimension_value, bucket, count(*) AS row_count
    FROM rows_by_value WHERE bucket IS NOT NULL GROUP BY 1, 2, 3
),
spans AS (SELECT table_name, min(bucket) AS lo, max(bucket) AS hi FROM counts GROUP BY 1),
grid AS (
    SELECT v.table_name, v.dimension_value,
           CAST(unnest(generate_series(s.lo, s.hi, INTERVAL 1 DAY)) AS DATE) AS bucket
    FROM (SELECT DISTINCT table_name, dimension_value FROM counts) AS v JOIN spans AS s USING (table_name)
),
series AS (
    SELECT g.table_name, g.dimension_value, g.bucket, CAST(coalesce(c.row_count, 0) AS BIGINT) AS row_count
    FROM grid AS g LEFT JOIN counts AS c
        ON g.table_name = c.table_name AND g.bucket = c.bucket
       AND g.dimension_value IS NOT DISTINCT FROM c.dimension_value
),
scored AS (
    SELECT *,
           count(row_count) OVER w AS n,
           avg(row_count) OVER w AS baseline_mean,
           stddev_samp(row_count) OVER w AS baseline_stddev
    FROM series
    WINDOW w AS (PARTITION BY table_name, dimension_value ORDER BY bucket
                 ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT table_name, dimension_value, bucket, row_count,
       CAST(baseline_mean AS DOUBLE) AS baseline_mean,
       CAST(baseline_stddev AS DOUBLE) AS baseline_stddev,
       CASE WHEN baseline_stddev <> 0 THEN (row_count - baseline_mean) / baseline_stddev END AS z_score,
       CASE WHEN baseline_stddev = 0 THEN row_count <> baseline_mean
            ELSE abs((row_count - baseline_mean) / baseline_stddev) > 3 END AS is_anomaly
FROM scored
WHERE n >= 7
