WITH minutes AS (
  SELECT unnest(range(TIMESTAMP '2024-03-04 00:00:00', TIMESTAMP '2024-03-11 00:00:00',
                      INTERVAL 1 MINUTE)) AS minute_ts
), covered AS (
  SELECT DISTINCT date_trunc('minute', created_ts AT TIME ZONE 'UTC') AS minute_ts FROM job_status
  WHERE starts_with(resource_name, 'line-router-')
)
SELECT minute_ts FROM minutes WHERE minute_ts NOT IN (SELECT minute_ts FROM covered)
