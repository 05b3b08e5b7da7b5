WITH {log},
owned AS (
    SELECT t.seq, t.hour_start, t.hashtag, CAST(json_extract(o.value, '$.user.id') AS BIGINT) AS account
    FROM tagged t JOIN obj o USING (seq)
    WHERE json_type(o.value, '$.user.id') IN ('BIGINT', 'UBIGINT')
),
per_account AS (
    SELECT hour_start, hashtag, account, count(*) AS n FROM owned GROUP BY ALL
),
tags AS (
    SELECT hour_start, hashtag, CAST(sum(n) AS BIGINT) AS posts, count(*) AS accounts, max(n) / sum(n) AS top_share
    FROM per_account GROUP BY hour_start, hashtag
)
SELECT *,
       row_number() OVER (PARTITION BY hour_start ORDER BY posts DESC, hashtag) AS post_rank,
       row_number() OVER (PARTITION BY hour_start ORDER BY accounts DESC, hashtag) AS account_rank
FROM tags
QUALIFY post_rank <= 10 OR account_rank <= 10
