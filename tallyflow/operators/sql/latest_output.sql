WITH c AS (
  SELECT *, split_part(object_key, '/', 1) AS route FROM bucket_objects
  WHERE NOT regexp_matches(regexp_extract(object_key, '[^/]*$'), '^[._]')
    AND split_part(object_key, '/', 1) IN ('data', 'errors')
), pick AS (
  SELECT *, row_number() OVER (PARTITION BY route ORDER BY last_modified DESC, object_key DESC) AS rn
  FROM c
), o AS (
  SELECT route, object_key,
         string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS parts
  FROM pick WHERE rn = 1 AND content <> ''
)
SELECT route, object_key, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no,
       unnest(parts) AS line
FROM o
