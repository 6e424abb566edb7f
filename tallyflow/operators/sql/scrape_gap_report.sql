WITH s AS (
  SELECT DISTINCT sample_ts, metric, job_id, task_name, subtask_index, task_attempt, instance, replica
  FROM metric_samples
), g AS (
  SELECT *, lag(sample_ts) OVER (
           PARTITION BY metric, job_id, task_name, subtask_index, task_attempt, instance, replica
           ORDER BY sample_ts) AS gap_start
  FROM s
)
SELECT metric, job_id, task_name, subtask_index, task_attempt, instance, replica, gap_start,
       sample_ts AS gap_end, (epoch_us(sample_ts) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM g WHERE (epoch_us(sample_ts) - epoch_us(gap_start)) / 1e6 > 10
