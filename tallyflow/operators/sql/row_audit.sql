SELECT run_id, seq,
       CASE WHEN value IS NULL OR value = 'INVALID' THEN 'ERROR' ELSE 'INFO' END AS level,
       CASE WHEN value IS NULL OR value = 'INVALID'
            THEN 'Processing Row ''' || coalesce(value, 'null') || ''' failed'
            ELSE 'Row ''' || value || ''' processed successfully' END AS message
FROM route_lines
