WITH latest AS (
  SELECT resource_name, arg_max(job_id, observed_ts) AS job_id, arg_max(state, observed_ts) AS state,
         arg_max(start_time, observed_ts) AS start_time, arg_max(update_time, observed_ts) AS update_time
  FROM job_status GROUP BY resource_name
)
SELECT resource_name, job_id, state,
       make_timestamp(TRY_CAST(start_time AS BIGINT) * 1000) AS start_ts,
       make_timestamp(TRY_CAST(update_time AS BIGINT) * 1000) AS end_ts,
       (TRY_CAST(update_time AS BIGINT) - TRY_CAST(start_time AS BIGINT)) / 1000.0 AS duration_seconds
FROM latest
WHERE state IN ('FINISHED', 'FAILED', 'CANCELED') AND start_time IS NOT NULL
