WITH totals AS (
    SELECT CAST(hora AS DATE) AS day, 'hashtag' AS report, hashtag AS term, CAST(sum(total) AS BIGINT) AS total
    FROM (SELECT DISTINCT hashtag, timezone('UTC', hora) AS hora, total FROM stored_hashtag_counts) GROUP BY 1, 3
    UNION ALL
    SELECT CAST(hora AS DATE), 'keyword', keywords, CAST(sum(total) AS BIGINT)
    FROM (SELECT DISTINCT keywords, timezone('UTC', hora) AS hora, total FROM stored_keyword_counts) GROUP BY 1, 3
    UNION ALL
    SELECT CAST(timezone('UTC', hora) AS DATE), 'author', screenname, count(*)
    FROM stored_author_rows WHERE screenname IS NOT NULL GROUP BY 1, 3
),
ranked AS (
    SELECT day, report, CAST(row_number() OVER (PARTITION BY day, report ORDER BY total DESC, term) AS INTEGER) AS rank, term, total
    FROM totals
)
SELECT day, report, rank, term, total FROM ranked WHERE rank <= 10
