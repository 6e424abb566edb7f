WITH s AS (
  SELECT DISTINCT sample_ts, metric, job_id, task_name, subtask_index, task_attempt, instance, value
  FROM metric_samples WHERE replica = 'prom-a'
), per AS (
  SELECT metric, job_id, task_name, subtask_index, task_attempt, instance,
         min(sample_ts) AS first_ts,
         max(sample_ts) FILTER (WHERE value IS NOT NULL) AS last_value_ts
  FROM s GROUP BY ALL
)
SELECT p.metric, p.job_id, p.task_name, p.subtask_index, p.task_attempt, p.instance, p.first_ts,
       p.last_value_ts,
       (SELECT max(x.value) FROM s x
         WHERE x.metric = p.metric AND x.job_id IS NOT DISTINCT FROM p.job_id
           AND x.task_name IS NOT DISTINCT FROM p.task_name
           AND x.subtask_index IS NOT DISTINCT FROM p.subtask_index
           AND x.task_attempt IS NOT DISTINCT FROM p.task_attempt
           AND x.instance = p.instance AND x.sample_ts = p.last_value_ts) AS last_value,
       (SELECT min(x.sample_ts) FROM s x
         WHERE x.metric = p.metric AND x.job_id IS NOT DISTINCT FROM p.job_id
           AND x.task_name IS NOT DISTINCT FROM p.task_name
           AND x.subtask_index IS NOT DISTINCT FROM p.subtask_index
           AND x.task_attempt IS NOT DISTINCT FROM p.task_attempt
           AND x.instance = p.instance AND x.value IS NULL
           AND x.sample_ts > p.last_value_ts) AS stale_ts
FROM per p WHERE p.last_value_ts IS NOT NULL
