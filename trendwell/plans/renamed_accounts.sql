WITH names AS (
    SELECT user.id AS user_id, user.screen_name AS screen_name, count(*) AS deliveries
    FROM feed_statuses
    WHERE kind = 'status' AND user.id IS NOT NULL AND user.screen_name IS NOT NULL
    GROUP BY 1, 2
)
SELECT user_id, screen_name, deliveries FROM names
QUALIFY count(*) OVER (PARTITION BY user_id) >= 2
