WITH newest AS (
  SELECT resource_name FROM job_status ORDER BY created_ts DESC, resource_name DESC LIMIT 1
), snap AS (
  SELECT j.* FROM job_status j JOIN newest n USING (resource_name)
  ORDER BY observed_ts DESC LIMIT 1
)
SELECT resource_name, created_ts, job_id, job_name, state,
       make_timestamp(CAST(TRY_CAST(start_time AS BIGINT) * 1000 AS BIGINT)) AS start_ts,
       make_timestamp(CAST(TRY_CAST(update_time AS BIGINT) * 1000 AS BIGINT)) AS update_ts,
       error
FROM snap
