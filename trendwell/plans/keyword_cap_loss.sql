WITH {log},
tokens AS (
    SELECT batch_ts, unnest({tokens_of_text}) AS keyword FROM obj WHERE topic = 'trends_in' AND text IS NOT NULL
),
counts AS (
    SELECT keyword, batch_ts, count(*) AS total FROM tokens
    WHERE NOT list_contains({stop_words}, keyword)
    GROUP BY keyword, batch_ts
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY batch_ts ORDER BY total DESC, keyword) AS rn FROM counts
),
totals AS (
    SELECT keyword, CAST(sum(total) FILTER (WHERE rn <= 50) AS BIGINT) AS capped_total,
           CAST(sum(total) AS BIGINT) AS uncapped_total
    FROM ranked GROUP BY keyword
)
SELECT keyword, coalesce(capped_total, 0) AS capped_total, uncapped_total,
       uncapped_total - coalesce(capped_total, 0) AS lost
FROM totals
WHERE uncapped_total - coalesce(capped_total, 0) > 0
