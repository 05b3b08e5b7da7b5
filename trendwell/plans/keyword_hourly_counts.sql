WITH {log},
tokens AS (
    SELECT hour_start, unnest({tokens_of_text}) AS keyword FROM obj WHERE topic = 'trends_in' AND text IS NOT NULL
)
SELECT hour_start, keyword, count(*) AS occurrences
FROM tokens
WHERE NOT list_contains({stop_words}, keyword)
GROUP BY hour_start, keyword
