WITH rows AS (
    SELECT 'stored_hashtag_counts' AS table_name, timezone('UTC', hora) AS hora, hashtag AS term FROM stored_hashtag_counts
    UNION ALL
    SELECT 'stored_keyword_counts', timezone('UTC', hora), keywords FROM stored_keyword_counts
    UNION ALL
    SELECT 'stored_author_rows', timezone('UTC', hora), screenname FROM stored_author_rows
    UNION ALL
    SELECT 'stored_watch_counts', timezone('UTC', hora), keyword FROM stored_watch_counts
),
batches AS (
    SELECT table_name, hora, count(*) AS row_count, count(DISTINCT term) AS distinct_terms FROM rows GROUP BY 1, 2
)
SELECT table_name, hora, row_count, distinct_terms FROM batches
WHERE row_count > CASE WHEN table_name = 'stored_watch_counts' THEN 6 ELSE 50 END
   OR (table_name <> 'stored_author_rows' AND row_count > distinct_terms)
