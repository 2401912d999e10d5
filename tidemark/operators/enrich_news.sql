-- Every staged article with publication date parts (Sunday = 0), text lengths in
-- characters, the category count and the keyword sentiment of its title.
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
