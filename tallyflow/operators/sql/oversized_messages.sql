SELECT topic, partition, "offset", CAST(octet_length(value) AS INTEGER) AS byte_length
FROM topic_records WHERE octet_length(value) > 1024
