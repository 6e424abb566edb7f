WITH expected AS (
  SELECT CASE WHEN value IS NULL OR value = 'INVALID' THEN 'errors' ELSE 'data' END AS route,
         strftime(emitted_ts AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket,
         sum(len(string_split_regex(coalesce(value, ''), '\r\n|\r|\n'))) AS expected_lines
  FROM route_lines GROUP BY 1, 2
), found AS (
  SELECT split_part(object_key, '/', 1) AS route, NULLIF(split_part(object_key, '/', 2), '') AS bucket,
         sum(CASE WHEN NOT regexp_matches(regexp_extract(object_key, '[^/]*$'), '^[._]') THEN
               CASE WHEN content = '' THEN 0
                    ELSE len(string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n'))
               END ELSE 0 END) AS committed_lines
  FROM bucket_objects GROUP BY 1, 2
)
SELECT coalesce(e.route, f.route) AS route, coalesce(e.bucket, f.bucket) AS bucket,
       CAST(coalesce(e.expected_lines, 0) AS BIGINT) AS expected_lines,
       CAST(coalesce(f.committed_lines, 0) AS BIGINT) AS committed_lines,
       CAST(coalesce(e.expected_lines, 0) - coalesce(f.committed_lines, 0) AS BIGINT) AS missing_lines
FROM expected e FULL OUTER JOIN found f ON e.route = f.route AND e.bucket IS NOT DISTINCT FROM f.bucket
