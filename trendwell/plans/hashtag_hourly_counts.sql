WITH {log}
SELECT hour_start, hashtag, count(*) AS posts FROM tagged GROUP BY hour_start, hashtag
