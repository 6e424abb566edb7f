SELECT topic, partition, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes,
       CAST(count(key) AS BIGINT) AS keyed
FROM topic_records GROUP BY ALL
