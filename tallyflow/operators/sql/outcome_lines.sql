SELECT run_id, seq,
       CASE WHEN value IS NULL OR value = 'INVALID' THEN 'Invalid Row: ' ELSE 'Processed: ' END
         || coalesce(value, 'null') AS line
FROM route_lines
