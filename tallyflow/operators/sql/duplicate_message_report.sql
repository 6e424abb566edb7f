WITH o AS (
  SELECT topic, partition, "offset", key, value,
         lag("offset") OVER w AS prev_offset, lag(key) OVER w AS prev_key,
         lag(value) OVER w AS prev_value
  FROM topic_records
  WINDOW w AS (PARTITION BY topic, partition ORDER BY "offset")
)
SELECT topic, partition, "offset", prev_offset AS previous_offset
FROM o
WHERE value IS NOT NULL AND value = prev_value AND key IS NOT DISTINCT FROM prev_key
