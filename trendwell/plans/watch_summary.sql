WITH {log},
tokens AS (
    SELECT batch_ts, unnest({tokens_of_text}) AS keyword FROM obj WHERE topic = 'people_in' AND text IS NOT NULL
)
SELECT keyword, batch_ts, count(*) AS total
FROM tokens
WHERE list_contains({watch_words}, keyword)
GROUP BY keyword, batch_ts
