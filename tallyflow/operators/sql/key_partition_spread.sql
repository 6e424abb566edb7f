WITH per_part AS (
  SELECT topic, key, partition, count(*) AS n FROM topic_records
  WHERE key IS NOT NULL GROUP BY ALL
)
SELECT topic, decode(key) AS key_text, list_sort(list(partition)) AS partitions,
       CAST(sum(n) AS BIGINT) AS messages
FROM per_part GROUP BY topic, key HAVING count(*) > 1
