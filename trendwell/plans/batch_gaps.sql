WITH times AS (
    SELECT DISTINCT 'stored_hashtag_counts' AS table_name, timezone('UTC', hora) AS hora FROM stored_hashtag_counts
    UNION
    SELECT DISTINCT 'stored_keyword_counts', timezone('UTC', hora) FROM stored_keyword_counts
    UNION
    SELECT DISTINCT 'stored_author_rows', timezone('UTC', hora) FROM stored_author_rows
    UNION
    SELECT DISTINCT 'stored_watch_counts', timezone('UTC', hora) FROM stored_watch_counts
),
pairs AS (
    SELECT table_name, lag(hora) OVER (PARTITION BY table_name ORDER BY hora) AS gap_start, hora AS gap_end FROM times
)
SELECT table_name, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 - 30 AS missing_seconds
FROM pairs
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 30000000
