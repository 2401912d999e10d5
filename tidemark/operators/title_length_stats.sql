-- Box-plot statistics of title length per sentiment class: linearly interpolated
-- quartiles, whiskers at the furthest lengths within 1.5 IQR, and outliers.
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
lengths AS (SELECT sentiment, title_length FROM enriched WHERE title_length IS NOT NULL),
quartiles AS (
    SELECT sentiment, CAST(count(*) AS BIGINT) AS n,
           quantile_cont(title_length, 0.25) AS q1,
           quantile_cont(title_length, 0.5) AS median,
           quantile_cont(title_length, 0.75) AS q3
    FROM lengths GROUP BY sentiment
),
bounds AS (
    SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM quartiles
)
SELECT b.sentiment, b.n, CAST(b.q1 AS DOUBLE) AS q1, CAST(b.median AS DOUBLE) AS median,
       CAST(b.q3 AS DOUBLE) AS q3, CAST(b.iqr AS DOUBLE) AS iqr,
       CAST(min(l.title_length) FILTER (WHERE l.title_length >= b.lo) AS INTEGER) AS lower_whisker,
       CAST(max(l.title_length) FILTER (WHERE l.title_length <= b.hi) AS INTEGER) AS upper_whisker,
       CAST(count(*) FILTER (WHERE l.title_length < b.lo OR l.title_length > b.hi) AS BIGINT) AS outliers
FROM bounds AS b JOIN lengths AS l USING (sentiment)
GROUP BY b.sentiment, b.n, b.q1, b.median, b.q3, b.iqr
