-- Lines of ended runs that their committed objects hold less often than the router should have written.
WITH routed AS (
SELECT run_id, seq,
       CASE WHEN value IS NULL OR value = 'INVALID' THEN 'errors' ELSE 'data' END AS route,
       strftime(emitted_ts AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket,
       CASE WHEN value IS NULL OR value = 'INVALID' THEN 'Invalid Row: ' ELSE 'Processed: ' END
         || coalesce(value, 'null') AS line
FROM route_lines
),
expected AS (
  SELECT run_id, route, bucket, unnest(string_split_regex(line, '\r\n|\r|\n')) AS line
  -- A break at the end of a value and the one after the line are one if they make CR LF.
  FROM (SELECT run_id, route, bucket, regexp_replace(line, '\r$', '') AS line FROM routed)
),
objects AS (
  SELECT run_id, split_part(object_key, '/', 1) AS route, split_part(object_key, '/', 2) AS bucket,
         regexp_replace(content, '(\r\n|\r|\n)$', '') AS content
  FROM run_objects
  WHERE left(regexp_extract(object_key, '[^/]*$'), 1) NOT IN ('.', '_') AND content <> ''
),
written AS (
  SELECT run_id, route, bucket, unnest(string_split_regex(content, '\r\n|\r|\n')) AS line FROM objects
),
ended AS (
  SELECT job_id FROM job_status WHERE job_id IS NOT NULL GROUP BY job_id
  HAVING arg_max(state, (observed_ts, resource_name)) IN ('FINISHED', 'FAILED', 'CANCELED')
),
counted AS (
  SELECT run_id, route, bucket, line, 1 AS n FROM expected
  UNION ALL SELECT run_id, route, bucket, line, -1 FROM written
)
SELECT run_id, route, bucket, line, CAST(sum(n) AS BIGINT) AS missing
FROM counted WHERE run_id IN (SELECT job_id FROM ended)
GROUP BY run_id, route, bucket, line HAVING sum(n) > 0
