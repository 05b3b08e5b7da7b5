WITH {log}
SELECT batch_ts,
       count(*) AS tagged_posts,
       count(*) FILTER (WHERE length(first_tag) >= 4) AS kept_posts,
       count(*) FILTER (WHERE first_tag IS NULL OR length(first_tag) < 4) AS short_first,
       CAST(sum(json_array_length(value, '$.entities.hashtags') - 1) AS BIGINT) AS ignored_tags
FROM obj
WHERE topic = 'trends_in' AND has_tags
GROUP BY batch_ts
