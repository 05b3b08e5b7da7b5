SELECT seq, any_value(topic) AS topic, any_value(timezone('UTC', arrival_ts)) AS arrival_ts, count(*) AS copies
FROM stream_messages
GROUP BY seq
HAVING count(*) > 1
