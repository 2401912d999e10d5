-- Positive, negative and neutral article counts for each of the ten latest days
-- that have news.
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
days AS (
    SELECT DISTINCT pub_date_only FROM enriched WHERE pub_date_only IS NOT NULL
    ORDER BY pub_date_only DESC LIMIT 10
)
SELECT d.pub_date_only,
       CAST(count(*) FILTER (WHERE e.sentiment = 'positive') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE e.sentiment = 'negative') AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE e.sentiment = 'neutral') AS BIGINT) AS neutral
FROM days AS d JOIN enriched AS e USING (pub_date_only)
GROUP BY d.pub_date_only
