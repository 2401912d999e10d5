-- The 1000 newest enriched articles: publication time descending with missing
-- times first, then id ascending, ranked from 1.
WITH enriched AS (
    SELECT news_id, pub_date, title, source, length(title) AS title_length,
           CAST(pub_date AS DATE) AS pub_date_only,
           CASE
               WHEN t LIKE '%bull%' OR t LIKE '%surge%' OR t LIKE '%rally%' OR t LIKE '%gain%'
                    OR t LIKE '%up%' OR t LIKE '%rise%' OR t LIKE '%positive%' THEN 'positive'
               WHEN t LIKE '%bear%' OR t LIKE '%crash%' OR t LIKE '%fall%' OR t LIKE '%drop%'
                    OR t LIKE '%down%' OR t LIKE '%decline%' OR t LIKE '%negative%' THEN 'negative'
               ELSE 'neutral'
           END AS sentiment
    FROM (SELECT id AS news_id,
                 CAST(json_extract_string(data, '$.pub_date') AS TIMESTAMP) AS pub_date,
                 json_extract_string(data, '$.title') AS title,
                 json_extract_string(data, '$.source') AS source,
                 lower(json_extract_string(data, '$.title')) AS t
          FROM raw_news)
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY pub_date DESC NULLS FIRST, news_id) AS INTEGER) AS rank,
           news_id, pub_date, title, source, sentiment, title_length
    FROM enriched
)
SELECT * FROM ranked WHERE rank <= 1000
