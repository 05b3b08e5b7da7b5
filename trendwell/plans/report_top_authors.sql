WITH totals AS (
    SELECT screenname AS screen_name, count(*) AS total FROM stored_author_rows
    WHERE timezone('UTC', hora) BETWEEN TIMESTAMP '2026-02-26 02:00:00' AND TIMESTAMP '2026-02-26 14:00:00'
      AND screenname IS NOT NULL
    GROUP BY screenname
    ORDER BY total DESC, screen_name
    LIMIT 10
)
SELECT screen_name, total, CAST(total AS DOUBLE) * 100.0 / CAST(sum(total) OVER () AS DOUBLE) AS pct, screen_name || ':  ' || total AS legend
FROM totals
ORDER BY total DESC, screen_name
