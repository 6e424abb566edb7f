SELECT run_id,
       CAST(count(*) FILTER (WHERE value IS NOT NULL AND value <> 'INVALID') AS BIGINT) AS success_counter,
       CAST(count(*) FILTER (WHERE value IS NULL OR value = 'INVALID') AS BIGINT) AS error_counter
FROM route_lines GROUP BY run_id
