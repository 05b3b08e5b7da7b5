WITH statuses AS (
    SELECT status_id, user.screen_name AS screen_name, timezone('UTC', created_at) AS created_at,
           row_number() OVER (PARTITION BY status_id ORDER BY seq) AS rn,
           count(*) OVER (PARTITION BY status_id) AS status_copies
    FROM feed_statuses WHERE kind = 'status'
),
deletes AS (
    SELECT status_id, min(timezone('UTC', received_ts)) AS deleted_at FROM feed_statuses WHERE kind = 'delete' GROUP BY status_id
)
SELECT s.status_id, s.screen_name, s.created_at, s.status_copies, d.deleted_at
FROM statuses s JOIN deletes d USING (status_id)
WHERE s.rn = 1
