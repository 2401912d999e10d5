-- Articles published per day (days without a publication date left out).
SELECT CAST(CAST(json_extract_string(data, '$.pub_date') AS TIMESTAMP) AS DATE) AS pub_date_only,
       CAST(count(*) AS BIGINT) AS articles
FROM raw_news
WHERE json_extract_string(data, '$.pub_date') IS NOT NULL
GROUP BY 1
