WITH latest AS (
  SELECT resource_name, arg_max(state, observed_ts) AS state,
         arg_max(start_time, observed_ts) AS start_time, arg_max(update_time, observed_ts) AS update_time
  FROM job_status GROUP BY resource_name
), runs AS (
  SELECT TRY_CAST(start_time AS BIGINT) * 1000 AS s,
         CASE WHEN state IN ('FINISHED', 'FAILED', 'CANCELED') THEN TRY_CAST(update_time AS BIGINT) * 1000
              ELSE epoch_us(TIMESTAMPTZ '2024-03-11 00:00:00+00') END AS e
  FROM latest WHERE start_time IS NOT NULL
), valid AS (
  SELECT * FROM runs WHERE s IS NOT NULL AND e IS NOT NULL AND s < e
), instants AS (
  SELECT s AS t FROM valid UNION SELECT e FROM valid
  UNION
  SELECT unnest(range((SELECT min(s) FROM valid) // 3600000000 * 3600000000,
                      (SELECT max(e) FROM valid) + 1, 3600000000))
), counts AS (
  SELECT i.t, count(v.s) AS n FROM instants i LEFT JOIN valid v ON v.s <= i.t AND i.t < v.e
  GROUP BY i.t
)
SELECT make_timestamp(t // 3600000000 * 3600000000) AS hour, CAST(max(n) AS BIGINT) AS peak_running
FROM counts GROUP BY 1 HAVING max(n) > 0
