WITH written AS (
  SELECT strftime(emitted_ts AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket,
         'Invalid Row: ' || coalesce(value, 'null') AS text
  FROM route_lines WHERE value IS NULL OR value = 'INVALID'
)
SELECT bucket, unnest(string_split_regex(text, '\r\n|\r|\n')) AS line FROM written
