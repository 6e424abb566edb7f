WITH o AS (
  SELECT object_key,
         string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS parts
  FROM bucket_objects
  WHERE content <> '' AND NOT regexp_matches(regexp_extract(object_key, '[^/]*$'), '^[._]')
    AND split_part(object_key, '/', 1) = 'errors'
), l AS (
  SELECT object_key, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no,
         unnest(parts) AS line FROM o
)
SELECT object_key, line_no, starts_with(line, 'Invalid Row: ') AS well_formed,
       CASE WHEN starts_with(line, 'Invalid Row: ') THEN substr(line, 14) END AS value
FROM l
