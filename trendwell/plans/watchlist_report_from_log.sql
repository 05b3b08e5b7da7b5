WITH {log},
tokens AS (
    SELECT batch_ts, unnest({tokens_of_text}) AS keyword FROM obj
    WHERE topic = 'people_in' AND text IS NOT NULL
      AND batch_ts BETWEEN TIMESTAMP '2026-03-03 17:30:00' AND TIMESTAMP '2026-03-03 18:30:00'
),
totals AS (
    SELECT keyword, count(DISTINCT batch_ts) AS total FROM tokens
    WHERE list_contains({watch_words}, keyword)
    GROUP BY keyword
)
SELECT keyword, total, CAST(total AS DOUBLE) * 100.0 / CAST(sum(total) OVER () AS DOUBLE) AS pct, keyword || ':  ' || total AS legend
FROM totals
ORDER BY total DESC, keyword
