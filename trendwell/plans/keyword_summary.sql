WITH {log},
tokens AS (
    SELECT batch_ts, unnest({tokens_of_text}) AS keyword FROM obj WHERE topic = 'trends_in' AND text IS NOT NULL
),
counts AS (
    SELECT keyword, batch_ts, count(*) AS total FROM tokens
    WHERE NOT list_contains({stop_words}, keyword)
    GROUP BY keyword, batch_ts
)
SELECT keyword, batch_ts, total
FROM counts
QUALIFY row_number() OVER (PARTITION BY batch_ts ORDER BY total DESC, keyword) <= 50
