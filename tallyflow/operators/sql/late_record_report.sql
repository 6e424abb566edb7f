WITH o AS (
  SELECT topic, partition, "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts
  FROM topic_records
)
SELECT topic, partition, "offset", "timestamp", high_ts,
       (epoch_us(high_ts) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM o WHERE (epoch_us(high_ts) - epoch_us("timestamp")) / 1e6 > 60
