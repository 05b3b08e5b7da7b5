WITH {log},
spellings AS (
    SELECT hashtag, count(*) AS posts, lower(regexp_replace(regexp_replace(hashtag, 'İ', 'i̇', 'g'), '(\pL\pM*)Σ(\PL|$)', '\1ς\2', 'g')) AS folded
    FROM tagged GROUP BY hashtag
)
SELECT folded, hashtag, posts FROM spellings
QUALIFY count(*) OVER (PARTITION BY folded) >= 2
