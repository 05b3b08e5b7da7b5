WITH {log}
SELECT seq, screen_name, batch_ts
FROM obj
WHERE topic = 'people_in' AND screen_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch_ts ORDER BY seq) <= 50
