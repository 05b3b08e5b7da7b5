WITH {log},
hourly AS (
    SELECT hour_start, hashtag, count(*) AS posts FROM tagged GROUP BY hour_start, hashtag
),
based AS (
    SELECT h.hour_start, h.hashtag, h.posts,
           CAST(coalesce((SELECT sum(p.posts) FROM hourly p
                          WHERE p.hashtag = h.hashtag
                            AND p.hour_start BETWEEN h.hour_start - INTERVAL 24 HOUR AND h.hour_start - INTERVAL 1 HOUR), 0)
                AS DOUBLE) / 24.0 AS baseline
    FROM hourly h
)
SELECT hour_start, hashtag, posts, baseline, CASE WHEN baseline > 0 THEN CAST(posts AS DOUBLE) / baseline END AS ratio
FROM based
WHERE posts >= 5 AND (baseline = 0 OR posts / baseline >= 3.0)
  AND hour_start >= (SELECT date_trunc('hour', min(arrival_ts)) FROM stream_messages WHERE topic = 'trends_in') + INTERVAL 24 HOUR
