WITH {log},
tokens AS (
    SELECT batch_ts, unnest({tokens_of_text}) AS keyword FROM obj WHERE topic = 'trends_in' AND text IS NOT NULL
),
counts AS (
    SELECT keyword, batch_ts, count(*) AS total FROM tokens
    WHERE NOT list_contains({stop_words}, keyword)
    GROUP BY keyword, batch_ts
),
capped AS (
    SELECT * FROM counts
    QUALIFY row_number() OVER (PARTITION BY batch_ts ORDER BY total DESC, keyword) <= 50
),
totals AS (
    SELECT keyword, CAST(sum(total) AS BIGINT) AS total FROM capped
    WHERE batch_ts BETWEEN TIMESTAMP '2026-03-03 17:30:00' AND TIMESTAMP '2026-03-03 18:30:00'
    GROUP BY keyword
    ORDER BY total DESC, keyword
    LIMIT 10
)
SELECT keyword, total, CAST(total AS DOUBLE) * 100.0 / CAST(sum(total) OVER () AS DOUBLE) AS pct, keyword || ':  ' || total AS legend
FROM totals
ORDER BY total DESC, keyword
