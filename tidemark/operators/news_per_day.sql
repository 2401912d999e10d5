-- Articles, days with news and their ratio over all raw news rows.
WITH days AS (
    SELECT CAST(CAST(json_extract_string(data, '$.pub_date') AS TIMESTAMP) AS DATE) AS pub_date_only
    FROM raw_news
)
SELECT CAST(count(*) AS BIGINT) AS articles,
       CAST(count(DISTINCT pub_date_only) AS BIGINT) AS days_with_news,
       CASE WHEN count(DISTINCT pub_date_only) > 0
            THEN CAST(count(*) AS DOUBLE) / count(DISTINCT pub_date_only) END AS news_per_day
FROM days
