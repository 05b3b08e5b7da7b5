WITH {log},
flags AS (
    SELECT d.seq, d.topic, d.batch_ts,
           coalesce(o.text IS NOT NULL, false) AS with_text,
           coalesce(o.screen_name IS NOT NULL, false) AS with_author,
           coalesce(o.has_tags, false) AS with_hashtags
    FROM dec d LEFT JOIN obj o USING (seq)
)
SELECT topic, batch_ts, count(*) AS messages,
       count(*) FILTER (WHERE with_text) AS with_text,
       count(*) FILTER (WHERE with_author) AS with_author,
       count(*) FILTER (WHERE with_hashtags) AS with_hashtags
FROM flags
GROUP BY topic, batch_ts
