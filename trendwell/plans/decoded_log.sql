msgs AS (
    SELECT DISTINCT seq, topic, timezone('UTC', arrival_ts) AS arrival_ts, value FROM stream_messages
),
dec AS (
    SELECT seq, topic, arrival_ts,
           make_timestamp((epoch_us(arrival_ts) // 30000000 + 1) * 30000000) AS batch_ts,
           make_timestamp((epoch_us(arrival_ts) // 3600000000) * 3600000000) AS hour_start,
           value,
           coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_obj
    FROM msgs
),
obj AS (
    SELECT seq, topic, arrival_ts, batch_ts, hour_start, value,
           CASE WHEN json_type(value, '$.text') = 'VARCHAR' THEN json_extract_string(value, '$.text') END AS text,
           CASE WHEN json_type(value, '$.user.screen_name') = 'VARCHAR'
                THEN json_extract_string(value, '$.user.screen_name') END AS screen_name,
           CASE WHEN json_type(value, '$.entities.hashtags[0].text') = 'VARCHAR'
                THEN json_extract_string(value, '$.entities.hashtags[0].text') END AS first_tag,
           coalesce(json_type(value, '$.entities.hashtags') = 'ARRAY'
                    AND json_array_length(value, '$.entities.hashtags') > 0, false) AS has_tags,
           json_exists(value, '$.delete') OR json_exists(value, '$.limit') AS is_notice
    FROM dec
    WHERE is_obj
),
tagged AS (
    SELECT seq, topic, arrival_ts, batch_ts, hour_start, first_tag AS hashtag
    FROM obj
    WHERE topic = 'trends_in' AND length(first_tag) >= 4
)
