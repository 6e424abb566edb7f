-- Per router run: last published counters, lines landed in each folder, final state.
WITH last AS (
  SELECT run_id, subtask_index,
         arg_max(success_counter, (task_attempt, reported_ts)) AS success_counter,
         arg_max(error_counter, (task_attempt, reported_ts)) AS error_counter
  FROM run_counters GROUP BY run_id, subtask_index
),
counters AS (
  SELECT run_id, sum(success_counter) AS success_counter, sum(error_counter) AS error_counter
  FROM last GROUP BY run_id
),
lines AS (
  SELECT run_id, split_part(object_key, '/', 1) AS route,
         unnest(string_split_regex(content, '\r\n|\r|\n')) AS line
  FROM run_objects
  WHERE left(regexp_extract(object_key, '[^/]*$'), 1) NOT IN ('.', '_')
),
landed AS (
  SELECT run_id, count_if(route = 'data' AND starts_with(line, 'Processed: ')) AS data_lines,
         count_if(route = 'errors' AND starts_with(line, 'Invalid Row: ')) AS error_lines
  FROM lines GROUP BY run_id
),
known AS (
  SELECT run_id FROM run_counters UNION SELECT run_id FROM run_objects
  UNION SELECT job_id FROM job_status WHERE starts_with(resource_name, 'line-router-') AND job_id IS NOT NULL
),
final AS (
  SELECT job_id, arg_max(state, (observed_ts, resource_name)) AS final_state
  FROM job_status WHERE job_id IS NOT NULL GROUP BY job_id
)
SELECT k.run_id, c.success_counter, c.error_counter, coalesce(l.data_lines, 0), coalesce(l.error_lines, 0),
       f.final_state
FROM known k LEFT JOIN counters c USING (run_id) LEFT JOIN landed l USING (run_id)
LEFT JOIN final f ON f.job_id = k.run_id
