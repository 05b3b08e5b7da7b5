WITH {log},
sample AS (
    SELECT seq, screen_name, batch_ts FROM obj
    WHERE topic = 'people_in' AND screen_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_ts ORDER BY seq) <= 50
),
totals AS (
    SELECT screen_name, count(*) AS total FROM sample
    WHERE batch_ts BETWEEN TIMESTAMP '2026-03-03 06:30:00' AND TIMESTAMP '2026-03-03 18:30:00'
    GROUP BY screen_name
    ORDER BY total DESC, screen_name
    LIMIT 10
)
SELECT screen_name, total, CAST(total AS DOUBLE) * 100.0 / CAST(sum(total) OVER () AS DOUBLE) AS pct, screen_name || ':  ' || total AS legend
FROM totals
ORDER BY total DESC, screen_name
