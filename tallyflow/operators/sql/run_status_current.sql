WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY resource_name ORDER BY observed_ts DESC) AS rn
  FROM job_status
)
SELECT resource_name, observed_ts, created_ts, job_id, state,
       make_timestamp(TRY_CAST(start_time AS BIGINT) * 1000) AS start_ts,
       make_timestamp(TRY_CAST(update_time AS BIGINT) * 1000) AS update_ts,
       error
FROM ranked WHERE rn = 1
