WITH rows AS (
    SELECT DISTINCT hashtag, timezone('UTC', hora) AS hora, total FROM stored_hashtag_counts
),
times AS (
    SELECT DISTINCT hora AS t FROM rows
),
sums AS (
    SELECT t, hashtag, CAST(sum(total) AS BIGINT) AS total
    FROM times JOIN rows ON rows.hora BETWEEN t - INTERVAL 1 HOUR AND t
    GROUP BY t, hashtag
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY t ORDER BY total DESC, hashtag) AS rn FROM sums
)
SELECT t AS batch_ts,
       max(hashtag) FILTER (WHERE rn = 1) AS hashtag,
       max(total) FILTER (WHERE rn = 1) AS total,
       max(total) FILTER (WHERE rn = 2) AS runner_up_total
FROM ranked
WHERE rn <= 2
GROUP BY t
