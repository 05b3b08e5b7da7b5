WITH {log}
SELECT seq, topic, arrival_ts, batch_ts,
       CASE WHEN json_type(value, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(value, '$.id') AS BIGINT) END AS status_id,
       CASE WHEN json_type(value, '$.created_at') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(value, '$.created_at'),
                     '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')
            THEN try_strptime(substr(json_extract_string(value, '$.created_at'), 5), '%b %d %H:%M:%S +0000 %Y') END AS created_at,
       text,
       screen_name,
       CASE WHEN json_type(value, '$.entities.hashtags') = 'ARRAY'
            THEN list_transform(CAST(json_extract(value, '$.entities.hashtags') AS JSON[]),
                                lambda t: CASE WHEN json_type(t, '$.text') = 'VARCHAR' THEN json_extract_string(t, '$.text') END)
       END AS hashtags,
       CASE WHEN json_type(value, '$.lang') = 'VARCHAR' THEN json_extract_string(value, '$.lang') END AS lang
FROM obj
WHERE NOT is_notice
