WITH o AS (
  SELECT topic, partition, "offset",
         lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev
  FROM topic_records
)
SELECT topic, partition, prev AS after_offset, "offset" AS next_offset,
       "offset" - prev - 1 AS missing
FROM o WHERE "offset" - prev > 1
