WITH {log},
posts AS (
    SELECT seq, hour_start, text, CASE WHEN length(first_tag) >= 4 THEN first_tag END AS hashtag
    FROM obj WHERE topic = 'trends_in' AND text IS NOT NULL
),
hours AS (SELECT hour_start, count(*) AS hour_posts FROM posts GROUP BY hour_start),
trending AS (
    SELECT hour_start, hashtag, count(*) AS tagged FROM posts WHERE hashtag IS NOT NULL GROUP BY hour_start, hashtag
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, hashtag) <= 10
),
words AS (
    SELECT DISTINCT * FROM (SELECT seq, hour_start, hashtag, unnest({tokens_of_text}) AS keyword FROM posts)
    WHERE NOT list_contains({stop_words}, keyword)
),
keywords AS (SELECT hour_start, keyword, count(*) AS keyword_posts FROM words GROUP BY ALL),
both_in AS (SELECT hour_start, hashtag, keyword, count(*) AS posts FROM words WHERE hashtag IS NOT NULL GROUP BY ALL)
SELECT hour_start, hashtag, keyword,
       row_number() OVER (PARTITION BY hour_start, hashtag
                          ORDER BY posts * hour_posts - tagged * keyword_posts DESC, keyword) AS rank,
       posts, posts - (tagged * keyword_posts) / hour_posts AS excess
FROM both_in JOIN trending USING (hour_start, hashtag) JOIN keywords USING (hour_start, keyword) JOIN hours USING (hour_start)
WHERE posts * hour_posts > tagged * keyword_posts AND NOT contains(keyword, lower(hashtag))
QUALIFY rank <= 5
