WITH {log},
tokens AS (
    SELECT batch_ts, unnest({tokens_of_text}) AS keyword FROM obj WHERE topic = 'people_in' AND text IS NOT NULL
),
authors AS (
    SELECT 'author' AS summary, screen_name AS term, batch_ts, seq, CAST(NULL AS BIGINT) AS total
    FROM obj
    WHERE topic = 'people_in' AND screen_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_ts ORDER BY seq) <= 50
)
SELECT * FROM authors
UNION ALL
SELECT 'watch', keyword, batch_ts, CAST(NULL AS BIGINT), count(*)
FROM tokens
WHERE list_contains({watch_words}, keyword)
GROUP BY keyword, batch_ts
