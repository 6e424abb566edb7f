WITH p AS (
  SELECT post_id, received_ts,
         lag(post_id) OVER w AS prev_id, lag(received_ts) OVER w AS prev_ts
  FROM bridge_posts WHERE body IS NOT NULL
  WINDOW w AS (PARTITION BY topic, body ORDER BY received_ts, post_id)
)
SELECT post_id, prev_id AS previous_post_id,
       (epoch_us(received_ts) - epoch_us(prev_ts)) / 1e6 AS gap_seconds
FROM p WHERE prev_id IS NOT NULL AND (epoch_us(received_ts) - epoch_us(prev_ts)) / 1e6 <= 60
