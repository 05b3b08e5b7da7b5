WITH {log}
SELECT CAST(arrival_ts AS DATE) AS day, screen_name, count(*) AS posts, count(DISTINCT batch_ts) AS active_batches
FROM obj
WHERE topic = 'people_in' AND screen_name IS NOT NULL
GROUP BY 1, 2
