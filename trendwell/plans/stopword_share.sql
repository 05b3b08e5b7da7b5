WITH {log},
tokens AS (
    SELECT hour_start, unnest({tokens_of_text}) AS token FROM obj WHERE topic = 'trends_in' AND text IS NOT NULL
),
counts AS (
    SELECT hour_start, count(*) AS tokens, count(*) FILTER (WHERE list_contains({stop_words}, token)) AS stop_tokens
    FROM tokens GROUP BY hour_start
)
SELECT hour_start, tokens, stop_tokens, CAST(stop_tokens AS DOUBLE) / CAST(tokens AS DOUBLE) AS share FROM counts
