WITH latest AS (
  SELECT resource_name, arg_max(state, observed_ts) AS state,
         arg_max(start_time, observed_ts) AS start_time, arg_max(update_time, observed_ts) AS update_time
  FROM job_status GROUP BY resource_name
), runs AS (
  SELECT make_timestamp(TRY_CAST(start_time AS BIGINT) * 1000) AS s,
         CASE WHEN state IN ('FINISHED', 'FAILED', 'CANCELED')
              THEN make_timestamp(TRY_CAST(update_time AS BIGINT) * 1000)
              ELSE TIMESTAMP '2024-03-11 00:00:00' END AS e
  FROM latest WHERE start_time IS NOT NULL
), grid AS (
  SELECT unnest(range(TIMESTAMP '2024-03-04 00:00:00', TIMESTAMP '2024-03-11 00:00:01',
                      INTERVAL 1 MINUTE)) AS t
)
SELECT t AS step_ts, CAST(count(*) AS BIGINT) AS running
FROM grid JOIN runs ON runs.s <= grid.t AND grid.t < runs.e
GROUP BY t
