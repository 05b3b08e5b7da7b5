WITH {log}
SELECT CAST(arrival_ts AS DATE) AS day, CAST(count(DISTINCT hashtag) AS DOUBLE) AS est_hashtags
FROM tagged GROUP BY 1
