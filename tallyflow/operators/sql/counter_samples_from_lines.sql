WITH b AS (
  SELECT run_id,
         CAST(ceil(epoch_us(min(emitted_ts)) / 5000000.0) * 5000000 AS BIGINT) AS lo,
         CAST(ceil(epoch_us(max(emitted_ts)) / 5000000.0) * 5000000 AS BIGINT) AS hi
  FROM route_lines GROUP BY run_id
), grid AS (
  SELECT run_id, unnest(range(lo, hi + 1, 5000000)) AS g FROM b
), counters AS (
  SELECT g.run_id, g.g, c.counter,
    (SELECT count(*) FROM route_lines l
      WHERE l.run_id = g.run_id AND epoch_us(l.emitted_ts) <= g.g
        AND ((c.counter = 'error_counter') = (l.value IS NULL OR l.value = 'INVALID'))) AS n
  FROM grid g, (VALUES ('success_counter'), ('error_counter')) c(counter)
)
SELECT make_timestamp(g) AS sample_ts, run_id, counter, CAST(n AS DOUBLE) AS value FROM counters
