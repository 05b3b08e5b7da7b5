WITH {log},
tokens AS (
    SELECT seq, hour_start, unnest({tokens_of_text}) AS keyword FROM obj WHERE topic = 'people_in' AND text IS NOT NULL
)
SELECT hour_start, keyword, count(*) AS occurrences, count(DISTINCT seq) AS posts
FROM tokens
WHERE list_contains({watch_words}, keyword)
GROUP BY hour_start, keyword
