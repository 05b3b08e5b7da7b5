WITH counts AS (
    {trend_summaries}
),
times AS (
    SELECT summary, batch_ts AS t, lag(batch_ts) OVER (PARTITION BY summary ORDER BY batch_ts) AS before
    FROM (SELECT DISTINCT summary, batch_ts FROM counts)
),
sums AS (
    SELECT summary, t, before, term, CAST(sum(total) AS BIGINT) AS total
    FROM times JOIN counts USING (summary)
    WHERE batch_ts BETWEEN t - INTERVAL 1 HOUR AND t
    GROUP BY ALL
),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY summary, t ORDER BY total DESC, term) AS rank FROM sums
    QUALIFY rank <= 10
)
SELECT summary, term, t AS batch_ts, rank, total
FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM kept o WHERE o.summary = k.summary AND o.term = k.term AND o.t = k.before)
