-- Articles per sentiment class and their percentage of all articles.
WITH classified AS (
    SELECT CASE
               WHEN t LIKE '%bull%' OR t LIKE '%surge%' OR t LIKE '%rally%' OR t LIKE '%gain%'
                    OR t LIKE '%up%' OR t LIKE '%rise%' OR t LIKE '%positive%' THEN 'positive'
               WHEN t LIKE '%bear%' OR t LIKE '%crash%' OR t LIKE '%fall%' OR t LIKE '%drop%'
                    OR t LIKE '%down%' OR t LIKE '%decline%' OR t LIKE '%negative%' THEN 'negative'
               ELSE 'neutral'
           END AS sentiment
    FROM (SELECT lower(json_extract_string(data, '$.title')) AS t FROM raw_news)
)
SELECT sentiment,
       CAST(count(*) AS BIGINT) AS articles,
       CAST(count(*) * 100.0 / sum(count(*)) OVER () AS DOUBLE) AS percentage
FROM classified
GROUP BY 1
