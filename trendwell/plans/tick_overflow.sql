WITH ticks AS (
    SELECT seq, make_timestamp((epoch_us(timezone('UTC', received_ts)) // 600000000 + 1) * 600000000) AS tick_end
    FROM feed_statuses
),
ranked AS (
    SELECT tick_end, seq, row_number() OVER (PARTITION BY tick_end ORDER BY seq) AS rn FROM ticks
)
SELECT tick_end, count(*) AS deliveries, least(count(*), 20000) AS kept, count(*) - least(count(*), 20000) AS dropped,
       max(seq) FILTER (WHERE rn <= 20000) AS last_kept_seq
FROM ranked
GROUP BY tick_end
