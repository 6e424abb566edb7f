WITH snaps AS (
  SELECT DISTINCT resource_name, observed_ts, state FROM job_status
), marked AS (
  SELECT *, lag(state) OVER (PARTITION BY resource_name ORDER BY observed_ts) AS prev FROM snaps
)
SELECT resource_name,
       CAST(row_number() OVER (PARTITION BY resource_name ORDER BY observed_ts) AS INTEGER) AS seq,
       state, observed_ts AS since
FROM marked WHERE prev IS NULL OR prev <> state
