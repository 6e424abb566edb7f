WITH s AS (
  SELECT DISTINCT sample_ts, metric, job_id, task_name, subtask_index, task_attempt, instance, replica, value
  FROM metric_samples WHERE replica IN ('prom-a', 'prom-b')
)
SELECT * FROM s WHERE replica = 'prom-a'
UNION ALL
SELECT b.* FROM s b WHERE b.replica = 'prom-b' AND NOT EXISTS (
  SELECT 1 FROM s a WHERE a.replica = 'prom-a' AND a.metric = b.metric
    AND a.job_id IS NOT DISTINCT FROM b.job_id AND a.task_name IS NOT DISTINCT FROM b.task_name
    AND a.subtask_index IS NOT DISTINCT FROM b.subtask_index
    AND a.task_attempt IS NOT DISTINCT FROM b.task_attempt AND a.instance = b.instance
    AND abs(epoch_us(a.sample_ts) - epoch_us(b.sample_ts)) <= 5000000)
