WITH o AS (
  SELECT split_part(object_key, '/', 1) AS route, NULLIF(split_part(object_key, '/', 2), '') AS bucket,
         NOT regexp_matches(regexp_extract(object_key, '[^/]*$'), '^[._]') AS committed,
         size, last_modified,
         CASE WHEN content = '' THEN 0
              ELSE len(string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n'))
         END AS n_lines
  FROM bucket_objects
)
SELECT route, bucket,
       CAST(count(*) FILTER (WHERE committed) AS BIGINT) AS committed,
       CAST(count(*) FILTER (WHERE NOT committed) AS BIGINT) AS in_progress,
       CAST(coalesce(sum(n_lines) FILTER (WHERE committed), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(size) FILTER (WHERE committed), 0) AS BIGINT) AS bytes,
       max(last_modified) FILTER (WHERE committed) AS last_modified
FROM o GROUP BY route, bucket
