WITH rows AS (
    SELECT DISTINCT keywords AS keyword, timezone('UTC', hora) AS hora, total FROM stored_keyword_counts
),
totals AS (
    SELECT keyword, CAST(sum(total) AS BIGINT) AS total FROM rows
    WHERE hora BETWEEN TIMESTAMP '2026-02-26 13:00:00' AND TIMESTAMP '2026-02-26 14:00:00'
    GROUP BY keyword
    ORDER BY total DESC, keyword
    LIMIT 10
)
SELECT keyword, total, CAST(total AS DOUBLE) * 100.0 / CAST(sum(total) OVER () AS DOUBLE) AS pct, keyword || ':  ' || total AS legend
FROM totals
ORDER BY total DESC, keyword
