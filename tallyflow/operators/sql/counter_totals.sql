WITH s AS (
  SELECT DISTINCT sample_ts, metric, job_id, task_name, subtask_index, task_attempt, instance, value
  FROM metric_samples WHERE replica = 'prom-a'
), grid AS (
  SELECT unnest(range(TIMESTAMPTZ '2024-03-04 00:00:00+00', TIMESTAMPTZ '2024-03-11 00:00:01+00',
                      INTERVAL 5 SECOND)) AS t
), ranked AS (
  SELECT g.t, s.*, row_number() OVER (
           PARTITION BY g.t, s.metric, s.job_id, s.task_name, s.subtask_index, s.task_attempt, s.instance
           ORDER BY s.sample_ts DESC) AS rn
  FROM grid g JOIN s ON s.sample_ts > g.t - INTERVAL 300 SECOND AND s.sample_ts <= g.t
), series AS (
  SELECT t AS step_ts, metric, job_id, task_name, subtask_index, task_attempt, instance, value
  FROM ranked WHERE rn = 1 AND value IS NOT NULL
)
, totals AS (
  SELECT step_ts, sum(CASE WHEN metric = 'task_operator_linerouter_error_counter' THEN value END) AS error_total,
         sum(CASE WHEN metric = 'task_operator_linerouter_success_counter' THEN value END) AS success_total
  FROM series GROUP BY step_ts
  HAVING error_total IS NOT NULL OR success_total IS NOT NULL
)
SELECT * FROM totals
