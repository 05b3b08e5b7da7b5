WITH totals AS (
    SELECT keyword, count(DISTINCT hora) AS total FROM stored_watch_counts
    WHERE timezone('UTC', hora) BETWEEN TIMESTAMP '2026-02-26 13:00:00' AND TIMESTAMP '2026-02-26 14:00:00'
    GROUP BY keyword
)
SELECT keyword, total, CAST(total AS DOUBLE) * 100.0 / CAST(sum(total) OVER () AS DOUBLE) AS pct, keyword || ':  ' || total AS legend
FROM totals
WHERE total > 0
ORDER BY total DESC, keyword
