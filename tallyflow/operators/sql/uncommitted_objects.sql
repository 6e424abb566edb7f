SELECT object_key, split_part(object_key, '/', 1) AS route,
       NULLIF(split_part(object_key, '/', 2), '') AS bucket, size, last_modified
FROM bucket_objects
WHERE regexp_matches(regexp_extract(object_key, '[^/]*$'), '^[._]')
