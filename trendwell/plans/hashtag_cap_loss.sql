WITH {log},
counts AS (
    SELECT hashtag, batch_ts, count(*) AS total FROM tagged GROUP BY hashtag, batch_ts
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY batch_ts ORDER BY total DESC, hashtag) AS rn FROM counts
),
totals AS (
    SELECT hashtag, CAST(sum(total) FILTER (WHERE rn <= 50) AS BIGINT) AS capped_total,
           CAST(sum(total) AS BIGINT) AS uncapped_total
    FROM ranked GROUP BY hashtag
)
SELECT hashtag, coalesce(capped_total, 0) AS capped_total, uncapped_total,
       uncapped_total - coalesce(capped_total, 0) AS lost
FROM totals
WHERE uncapped_total - coalesce(capped_total, 0) > 0
