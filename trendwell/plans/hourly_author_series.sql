WITH rows AS (
    SELECT screenname AS screen_name, timezone('UTC', hora) AS hora FROM stored_author_rows WHERE screenname IS NOT NULL
),
hours AS (
    SELECT DISTINCT date_trunc('hour', hora) + k * INTERVAL 1 HOUR AS as_of FROM rows, range(0, 12 + 1) t(k)
),
totals AS (
    SELECT h.as_of, r.screen_name, count(*) AS total
    FROM hours h JOIN rows r ON r.hora BETWEEN h.as_of - INTERVAL 12 HOUR AND h.as_of
    GROUP BY h.as_of, r.screen_name
),
ranked AS (
    SELECT as_of, CAST(row_number() OVER (PARTITION BY as_of ORDER BY total DESC, screen_name) AS INTEGER) AS rank, screen_name, total
    FROM totals
),
top AS (
    SELECT * FROM ranked WHERE rank <= 10
)
SELECT as_of, rank, screen_name, total, CAST(total AS DOUBLE) * 100.0 / CAST(sum(total) OVER (PARTITION BY as_of) AS DOUBLE) AS pct
FROM top
