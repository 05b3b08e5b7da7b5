WITH rows AS (
    SELECT DISTINCT keyword AS keyword, timezone('UTC', hora) AS hora FROM stored_watch_counts
),
hours AS (
    SELECT DISTINCT date_trunc('hour', hora) + k * INTERVAL 1 HOUR AS as_of FROM rows, range(0, 1 + 1) t(k)
),
totals AS (
    SELECT h.as_of, r.keyword, count(DISTINCT r.hora) AS total
    FROM hours h JOIN rows r ON r.hora BETWEEN h.as_of - INTERVAL 1 HOUR AND h.as_of
    GROUP BY h.as_of, r.keyword
),
ranked AS (
    SELECT as_of, CAST(row_number() OVER (PARTITION BY as_of ORDER BY total DESC, keyword) AS INTEGER) AS rank, keyword, total
    FROM totals
),
top AS (
    SELECT * FROM ranked
)
SELECT as_of, rank, keyword, total, CAST(total AS DOUBLE) * 100.0 / CAST(sum(total) OVER (PARTITION BY as_of) AS DOUBLE) AS pct
FROM top
