SELECT run_id, seq,
       CASE WHEN value IS NULL OR value = 'INVALID' THEN 'errors' ELSE 'data' END AS route,
       strftime(emitted_ts AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket,
       CASE WHEN value IS NULL OR value = 'INVALID' THEN 'Invalid Row: ' ELSE 'Processed: ' END
         || coalesce(value, 'null') AS line
FROM route_lines
