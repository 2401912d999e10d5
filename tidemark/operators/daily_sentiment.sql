-- Sentiment totals per publication day from the raw news envelopes.  A title is
-- positive if it contains a positive keyword, else negative if it contains a
-- negative one, else neutral (lower-cased substring match).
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
