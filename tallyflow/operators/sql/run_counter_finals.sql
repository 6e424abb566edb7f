WITH s AS (
  SELECT DISTINCT sample_ts, metric, job_id, task_name, subtask_index, task_attempt, instance, value
  FROM metric_samples
  WHERE replica = 'prom-a'
    AND metric IN ('task_operator_linerouter_success_counter', 'task_operator_linerouter_error_counter')
), top AS (
  SELECT job_id, subtask_index, max(task_attempt) AS top_attempt
  FROM s GROUP BY job_id, subtask_index
), last AS (
  SELECT metric, job_id, task_name, subtask_index, task_attempt, instance,
         arg_max(value, sample_ts) AS last_value
  FROM s WHERE value IS NOT NULL
  GROUP BY metric, job_id, task_name, subtask_index, task_attempt, instance
)
SELECT l.job_id,
       CASE WHEN l.metric = 'task_operator_linerouter_success_counter' THEN 'success_counter'
            ELSE 'error_counter' END AS counter,
       sum(l.last_value) AS final_value
FROM last l JOIN top t
  ON l.job_id IS NOT DISTINCT FROM t.job_id
 AND l.subtask_index IS NOT DISTINCT FROM t.subtask_index AND l.task_attempt = t.top_attempt
GROUP BY 1, 2
