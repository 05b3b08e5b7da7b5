WITH copies AS (
    SELECT seq, count(*) AS n FROM stream_messages GROUP BY seq
),
{log},
kinds AS (
    SELECT d.seq, d.topic, d.hour_start,
           CASE WHEN NOT d.is_obj THEN 'bad'
                WHEN json_exists(d.value, '$.delete') THEN 'delete'
                WHEN json_exists(d.value, '$.limit') THEN 'limit'
                ELSE 'post' END AS kind,
           c.n
    FROM dec d JOIN copies c USING (seq)
)
SELECT hour_start, topic, kind, count(*) AS messages, count(*) FILTER (WHERE n > 1) AS redelivered
FROM kinds
GROUP BY hour_start, topic, kind
