WITH {log},
counts AS (
    SELECT hashtag, batch_ts, count(*) AS total FROM tagged GROUP BY hashtag, batch_ts
),
capped AS (
    SELECT * FROM counts
    QUALIFY row_number() OVER (PARTITION BY batch_ts ORDER BY total DESC, hashtag) <= 50
),
totals AS (
    SELECT hashtag, CAST(sum(total) AS BIGINT) AS total FROM capped
    WHERE batch_ts BETWEEN TIMESTAMP '2026-03-03 17:30:00' AND TIMESTAMP '2026-03-03 18:30:00'
    GROUP BY hashtag
    ORDER BY total DESC, hashtag
    LIMIT 10
)
SELECT hashtag, total, CAST(total AS DOUBLE) * 100.0 / CAST(sum(total) OVER () AS DOUBLE) AS pct, hashtag || ':  ' || total AS legend
FROM totals
ORDER BY total DESC, hashtag
