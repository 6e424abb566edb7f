SELECT run_id, seq, value,
       CASE WHEN value IS NULL OR value = 'INVALID' THEN 'errors' ELSE 'data' END AS route
FROM route_lines
