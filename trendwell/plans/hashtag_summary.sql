WITH {log},
counts AS (
    SELECT hashtag, batch_ts, count(*) AS total FROM tagged GROUP BY hashtag, batch_ts
)
SELECT hashtag, batch_ts, total
FROM counts
QUALIFY row_number() OVER (PARTITION BY batch_ts ORDER BY total DESC, hashtag) <= 50
