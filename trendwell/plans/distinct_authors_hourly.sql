WITH {log}
SELECT topic, hour_start, CAST(count(DISTINCT screen_name) AS DOUBLE) AS est_authors
FROM obj WHERE screen_name IS NOT NULL
GROUP BY topic, hour_start
