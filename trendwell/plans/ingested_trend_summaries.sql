WITH {log},
hashtag_counts AS (
    SELECT hashtag AS term, batch_ts, count(*) AS total FROM tagged GROUP BY hashtag, batch_ts
),
tokens AS (
    SELECT batch_ts, unnest({tokens_of_text}) AS keyword FROM obj WHERE topic = 'trends_in' AND text IS NOT NULL
),
keyword_counts AS (
    SELECT keyword AS term, batch_ts, count(*) AS total FROM tokens
    WHERE NOT list_contains({stop_words}, keyword)
    GROUP BY keyword, batch_ts
)
SELECT 'hashtag' AS summary, term, batch_ts, total FROM hashtag_counts
QUALIFY row_number() OVER (PARTITION BY batch_ts ORDER BY total DESC, term) <= 50
UNION ALL
SELECT 'keyword', term, batch_ts, total FROM keyword_counts
QUALIFY row_number() OVER (PARTITION BY batch_ts ORDER BY total DESC, term) <= 50
