WITH o AS (
  SELECT object_key, last_modified,
         string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS parts
  FROM bucket_objects
  WHERE content <> '' AND NOT regexp_matches(regexp_extract(object_key, '[^/]*$'), '^[._]')
)
SELECT object_key, split_part(object_key, '/', 1) AS route,
       NULLIF(split_part(object_key, '/', 2), '') AS bucket,
       CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no,
       unnest(parts) AS line, last_modified AS modified
FROM o
