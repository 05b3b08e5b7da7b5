SELECT status_id, count(*) AS deliveries, min(seq) AS first_seq, max(seq) AS last_seq,
       min(timezone('UTC', received_ts)) AS first_received, max(timezone('UTC', received_ts)) AS last_received
FROM feed_statuses
WHERE kind = 'status' AND status_id IS NOT NULL
GROUP BY status_id
HAVING count(*) >= 2
