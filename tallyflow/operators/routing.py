"""The line router: validate each input line and route it to data or errors.

A line fails exactly when its value is null or equals the text ``INVALID``
(case-sensitive, no trimming, no Unicode folding).  Routing is a per-row
projection: it never shuffles, so the input is read once for both outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import (ERROR_PREFIX, SUCCESS_PREFIX, hour_bucket, null_as_text,
                                      utc_day)

# The value the router rejects.
INVALID_VALUE = "INVALID"


def is_ok(value: Column, invalid: str = INVALID_VALUE) -> Column:
    """True when a line succeeds; null values fail."""
    return F.coalesce(value != F.lit(invalid), F.lit(False))


def route_of(value: Column) -> Column:
    return F.when(is_ok(value), F.lit("data")).otherwise(F.lit("errors"))


def outcome_line(value: Column) -> Column:
    """The text written for a line: a success or an error prefix, then the value."""
    prefix = F.when(is_ok(value), F.lit(SUCCESS_PREFIX)).otherwise(F.lit(ERROR_PREFIX))
    return F.concat(prefix, null_as_text(value))


def validate_and_route(lines: DataFrame) -> DataFrame:
    return lines.select("run_id", "seq", "value", route_of(F.col("value")).alias("route"))


def outcome_lines(lines: DataFrame) -> DataFrame:
    return lines.select("run_id", "seq", outcome_line(F.col("value")).alias("line"))


def row_audit(lines: DataFrame) -> DataFrame:
    """The router's per-line log entry as columns: level and message."""
    ok = is_ok(F.col("value"))
    shown = null_as_text(F.col("value"))
    message = F.when(ok, F.concat(F.lit("Row '"), shown, F.lit("' processed successfully"))) \
               .otherwise(F.concat(F.lit("Processing Row '"), shown, F.lit("' failed")))
    return lines.select("run_id", "seq",
                        F.when(ok, F.lit("INFO")).otherwise(F.lit("ERROR")).alias("level"),
                        message.alias("message"))


def routed(lines: DataFrame) -> DataFrame:
    """Route, hourly bucket and written line per input line (copies give copies)."""
    return lines.select("run_id", "seq",
                        route_of(F.col("value")).alias("route"),
                        hour_bucket(F.col("emitted_ts")).alias("bucket"),
                        outcome_line(F.col("value")).alias("line"))


def outcome_counters(lines: DataFrame) -> DataFrame:
    """Successful and failed lines per run: the two published counters."""
    ok = is_ok(F.col("value"))
    return (lines.groupBy("run_id")
            .agg(F.count_if(ok).alias("success_counter"),
                 F.count_if(~ok).alias("error_counter")))


def outcome_by_hour(lines: DataFrame) -> DataFrame:
    """Routed lines per hourly bucket and route."""
    return (lines.groupBy(hour_bucket(F.col("emitted_ts")).alias("bucket"),
                          route_of(F.col("value")).alias("route"))
            .agg(F.count(F.lit(1)).alias("lines")))


def error_rate_per_run(lines: DataFrame, status: DataFrame) -> DataFrame:
    """Per run: line count, error count and share, and the final reported state.

    The final state is the latest snapshot per job id, reduced with a
    grouped ``max_by`` before the join so each side has one row per run.
    """
    ok = is_ok(F.col("value"))
    per_run = (lines.groupBy("run_id")
               .agg(F.count(F.lit(1)).alias("lines"), F.count_if(~ok).alias("errors"))
               .withColumn("error_share", F.col("errors") / F.col("lines")))
    final = (status.where(F.col("job_id").isNotNull())
             .groupBy("job_id")
             .agg(F.max_by("state", "observed_ts").alias("final_state")))
    return (per_run.join(final, per_run["run_id"] == final["job_id"], "left")
            .select("run_id", "lines", "errors", "error_share", "final_state"))


def counter_samples(lines: DataFrame, step_seconds: int = 5, ok: Column | None = None) -> DataFrame:
    """The router's cumulative counters per run as time-series samples.

    Per run the grid is every multiple of ``step_seconds`` from the first at
    or after its earliest line to the first at or after its latest line; each
    sample counts the run's lines of one outcome emitted at or before it.
    ``ok`` tells which lines succeeded, where there is no ``value`` to judge.
    """
    ok = is_ok(F.col("value")) if ok is None else ok
    step_us = step_seconds * 1_000_000
    micros = F.unix_micros("emitted_ts")
    ceil_us = (F.ceil(micros / F.lit(step_us)) * F.lit(step_us)).cast("bigint")
    per_step = (lines.groupBy("run_id", ceil_us.alias("grid_us"))
                .agg(F.count_if(ok).alias("ok_n"), F.count_if(~ok).alias("err_n")))
    bounds = (per_step.groupBy("run_id")
              .agg(F.min("grid_us").alias("lo"), F.max("grid_us").alias("hi")))
    grid = bounds.select("run_id", F.explode(F.sequence("lo", "hi", F.lit(step_us)))
                         .alias("grid_us"))
    filled = grid.join(per_step, ["run_id", "grid_us"], "left")
    w = (Window.partitionBy("run_id").orderBy("grid_us")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = filled.select(
        "run_id", F.timestamp_micros("grid_us").alias("sample_ts"),
        F.sum(F.coalesce("ok_n", F.lit(0))).over(w).alias("success_counter"),
        F.sum(F.coalesce("err_n", F.lit(0))).over(w).alias("error_counter"))
    return cum.select(
        "sample_ts", "run_id",
        F.inline(F.array(
            F.struct(F.lit("success_counter").alias("counter"),
                     F.col("success_counter").cast("double").alias("value")),
            F.struct(F.lit("error_counter").alias("counter"),
                     F.col("error_counter").cast("double").alias("value")))))


# Full metric names under which the router's counters are published.
COUNTER_METRICS = {
    "success_counter": "task_operator_linerouter_success_counter",
    "error_counter": "task_operator_linerouter_error_counter",
}


def as_metric_samples(samples: DataFrame, task_name: str = "line-router",
                      instance: str = "tallyflow", replica: str = "prom-a") -> DataFrame:
    """Counter samples in the long metrics-table layout the dashboard reads."""
    metric = F.when(F.col("counter") == "success_counter",
                    F.lit(COUNTER_METRICS["success_counter"])) \
              .otherwise(F.lit(COUNTER_METRICS["error_counter"]))
    return samples.select(
        "sample_ts", metric.alias("metric"), F.col("run_id").alias("job_id"),
        F.lit(task_name).alias("task_name"), F.lit(0).alias("subtask_index"),
        F.lit(0).alias("task_attempt"), F.lit(instance).alias("instance"),
        F.lit(replica).alias("replica"), "value")


def append_metric_samples(samples: DataFrame, table_path: str) -> None:
    """Append counter samples to a Parquet metrics table, partitioned by day."""
    (as_metric_samples(samples).withColumn("day", utc_day(F.col("sample_ts")))
     .write.mode("append").partitionBy("day").parquet(table_path))
