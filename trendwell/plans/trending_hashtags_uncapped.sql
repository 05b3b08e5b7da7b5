WITH {log},
totals AS (
    SELECT hashtag, count(*) AS total FROM tagged
    WHERE batch_ts BETWEEN TIMESTAMP '2026-03-03 17:30:00' AND TIMESTAMP '2026-03-03 18:30:00'
    GROUP BY hashtag
    ORDER BY total DESC, hashtag
    LIMIT 10
)
SELECT hashtag, total, CAST(total AS DOUBLE) * 100.0 / CAST(sum(total) OVER () AS DOUBLE) AS pct, hashtag || ':  ' || total AS legend
FROM totals
ORDER BY total DESC, hashtag
