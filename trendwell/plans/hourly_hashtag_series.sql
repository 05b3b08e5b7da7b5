WITH rows AS (
    SELECT DISTINCT hashtag AS hashtag, timezone('UTC', hora) AS hora, total FROM stored_hashtag_counts
),
hours AS (
    SELECT DISTINCT date_trunc('hour', hora) + k * INTERVAL 1 HOUR AS as_of FROM rows, range(0, 1 + 1) t(k)
),
totals AS (
    SELECT h.as_of, r.hashtag, CAST(sum(r.total) AS BIGINT) AS total
    FROM hours h JOIN rows r ON r.hora BETWEEN h.as_of - INTERVAL 1 HOUR AND h.as_of
    GROUP BY h.as_of, r.hashtag
),
ranked AS (
    SELECT as_of, CAST(row_number() OVER (PARTITION BY as_of ORDER BY total DESC, hashtag) AS INTEGER) AS rank, hashtag, total
    FROM totals
),
top AS (
    SELECT * FROM ranked WHERE rank <= 10
)
SELECT as_of, rank, hashtag, total, CAST(total AS DOUBLE) * 100.0 / CAST(sum(total) OVER (PARTITION BY as_of) AS DOUBLE) AS pct
FROM top
