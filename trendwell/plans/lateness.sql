WITH {log},
posts AS (
    SELECT seq, hour_start, arrival_ts,
           CASE WHEN json_type(value, '$.created_at') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(value, '$.created_at'),
                         '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')
                THEN try_strptime(substr(json_extract_string(value, '$.created_at'), 5), '%b %d %H:%M:%S +0000 %Y') END AS created_at
    FROM obj
    WHERE NOT is_notice
),
lags AS (
    SELECT hour_start, epoch_us(arrival_ts) - epoch_us(created_at) AS lag_us FROM posts
)
SELECT hour_start,
       CASE WHEN lag_us IS NULL THEN 'unknown'
            WHEN lag_us < 0 THEN 'ahead'
            WHEN lag_us < 60000000 THEN 'prompt'
            WHEN lag_us < 3600000000 THEN 'late'
            WHEN lag_us < 86400000000 THEN 'very_late'
            ELSE 'stale' END AS bucket,
       count(*) AS posts,
       max(CAST(trunc(lag_us / 1000000) AS BIGINT)) AS max_lag_seconds
FROM lags
GROUP BY 1, 2
