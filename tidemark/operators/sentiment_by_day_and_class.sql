-- Articles per publication day and keyword sentiment class, with the mean title
-- length (characters) and per-class counts.
WITH staged AS (
    SELECT CAST(CAST(json_extract_string(data, '$.pub_date') AS TIMESTAMP) AS DATE) AS pub_date_only,
           json_extract_string(data, '$.title') AS title,
           lower(json_extract_string(data, '$.title')) AS t
    FROM raw_news
),
classified AS (
    SELECT pub_date_only, length(title) AS title_length,
           CASE
               WHEN t LIKE '%bull%' OR t LIKE '%surge%' OR t LIKE '%rally%' OR t LIKE '%gain%'
                    OR t LIKE '%up%' OR t LIKE '%rise%' OR t LIKE '%positive%' THEN 'positive'
               WHEN t LIKE '%bear%' OR t LIKE '%crash%' OR t LIKE '%fall%' OR t LIKE '%drop%'
                    OR t LIKE '%down%' OR t LIKE '%decline%' OR t LIKE '%negative%' THEN 'negative'
               ELSE 'neutral'
           END AS sentiment
    FROM staged
)
SELECT pub_date_only, sentiment,
       CAST(count(*) AS BIGINT) AS news_count,
       avg(title_length) AS avg_title_length,
       CAST(count(*) FILTER (WHERE sentiment = 'positive') AS BIGINT) AS positive_count,
       CAST(count(*) FILTER (WHERE sentiment = 'negative') AS BIGINT) AS negative_count,
       CAST(count(*) FILTER (WHERE sentiment = 'neutral') AS BIGINT) AS neutral_count
FROM classified
GROUP BY pub_date_only, sentiment
