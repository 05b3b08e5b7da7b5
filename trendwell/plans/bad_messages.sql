WITH {log}
SELECT seq, topic, arrival_ts,
       CASE WHEN value IS NULL THEN 'null' WHEN json_valid(value) THEN 'not_object' ELSE 'unparsable' END AS reason,
       value
FROM dec
WHERE NOT is_obj
