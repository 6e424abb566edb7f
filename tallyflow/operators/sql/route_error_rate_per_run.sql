WITH per_run AS (
  SELECT run_id, CAST(count(*) AS BIGINT) AS lines,
         CAST(count(*) FILTER (WHERE value IS NULL OR value = 'INVALID') AS BIGINT) AS errors
  FROM route_lines GROUP BY run_id
), final AS (
  SELECT job_id, arg_max(state, observed_ts) AS final_state
  FROM job_status WHERE job_id IS NOT NULL GROUP BY job_id
)
SELECT p.run_id, p.lines, p.errors, p.errors / p.lines AS error_share, f.final_state
FROM per_run p LEFT JOIN final f ON p.run_id = f.job_id
