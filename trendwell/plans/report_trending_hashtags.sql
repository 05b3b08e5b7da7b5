WITH rows AS (
    SELECT DISTINCT hashtag, timezone('UTC', hora) AS hora, total FROM stored_hashtag_counts
),
totals AS (
    SELECT hashtag, CAST(sum(total) AS BIGINT) AS total FROM rows
    WHERE hora BETWEEN TIMESTAMP '2026-02-26 13:00:00' AND TIMESTAMP '2026-02-26 14:00:00'
    GROUP BY hashtag
    ORDER BY total DESC, hashtag
    LIMIT 10
)
SELECT hashtag, total, CAST(total AS DOUBLE) * 100.0 / CAST(sum(total) OVER () AS DOUBLE) AS pct, hashtag || ':  ' || total AS legend
FROM totals
ORDER BY total DESC, hashtag
