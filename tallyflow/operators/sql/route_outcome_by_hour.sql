SELECT strftime(emitted_ts AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket,
       CASE WHEN value IS NULL OR value = 'INVALID' THEN 'errors' ELSE 'data' END AS route,
       CAST(count(*) AS BIGINT) AS lines
FROM route_lines GROUP BY 1, 2
