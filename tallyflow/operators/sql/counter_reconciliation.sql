WITH counted AS (
  SELECT run_id,
         CAST(count(*) FILTER (WHERE value IS NOT NULL AND value <> 'INVALID') AS BIGINT) AS success_lines,
         CAST(count(*) FILTER (WHERE value IS NULL OR value = 'INVALID') AS BIGINT) AS error_lines
  FROM route_lines GROUP BY run_id
), s AS (
  SELECT DISTINCT sample_ts, metric, job_id, task_name, subtask_index, task_attempt, instance, value
  FROM metric_samples
  WHERE replica = 'prom-a'
    AND metric IN ('task_operator_linerouter_success_counter', 'task_operator_linerouter_error_counter')
), top AS (
  SELECT metric, job_id, subtask_index, max(task_attempt) AS top_attempt
  FROM s GROUP BY metric, job_id, subtask_index
), last AS (
  SELECT metric, job_id, task_name, subtask_index, task_attempt, instance,
         arg_max(value, sample_ts) AS last_value
  FROM s WHERE value IS NOT NULL GROUP BY ALL
), finals AS (
  SELECT l.job_id AS run_id,
         sum(CASE WHEN l.metric = 'task_operator_linerouter_success_counter' THEN l.last_value END) AS published_success,
         sum(CASE WHEN l.metric = 'task_operator_linerouter_error_counter' THEN l.last_value END) AS published_error
  FROM last l JOIN top t
    ON l.metric = t.metric AND l.job_id IS NOT DISTINCT FROM t.job_id
   AND l.subtask_index IS NOT DISTINCT FROM t.subtask_index AND l.task_attempt = t.top_attempt
  GROUP BY l.job_id
)
SELECT coalesce(c.run_id, f.run_id) AS run_id, c.success_lines, c.error_lines,
       f.published_success, f.published_error,
       coalesce(f.published_success = c.success_lines AND f.published_error = c.error_lines, false) AS matches
FROM counted c FULL OUTER JOIN finals f ON c.run_id = f.run_id
