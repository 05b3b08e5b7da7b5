WITH parts AS (
    SELECT DISTINCT 'hashtag' AS summary, hashtag AS term, timezone('UTC', hora) AS batch_ts, total FROM stored_hashtag_counts
    UNION ALL
    SELECT DISTINCT 'keyword', keywords, timezone('UTC', hora), total FROM stored_keyword_counts
    UNION ALL
    SELECT 'author', screenname, timezone('UTC', hora), CAST(NULL AS BIGINT) FROM stored_author_rows
    UNION ALL
    SELECT DISTINCT 'watch', keyword, timezone('UTC', hora), total FROM stored_watch_counts
)
SELECT summary, term, batch_ts, CAST(batch_ts AS DATE) AS batch_date, total FROM parts
