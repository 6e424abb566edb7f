"""Job resource status: latest snapshots, durations, histories and concurrency.

Status snapshots report ``start_time`` and ``update_time`` as epoch
milliseconds written as text; they are read as timestamps here.  Counting
running jobs over time is a sweep: each run adds +1 at its start and -1 at
its end, and a prefix sum over a time grid gives the count at every instant,
so the work grows with the runs plus the grid, never runs x grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.text import epoch_millis, utc_day, utc_hour
from tallyflow.operators.metrics import _micros
from tallyflow.operators.ordered import previous_in_order, running_sum

FINAL_STATES = ("FINISHED", "FAILED", "CANCELED")
ROUTER_PREFIX = "line-router-"
WEEK_START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
WEEK_END = dt.datetime(2024, 3, 11, tzinfo=dt.timezone.utc)


def latest_snapshots(status: DataFrame) -> DataFrame:
    """Each resource's snapshot with the greatest observed_ts (copies are equal)."""
    cols = [c for c in status.columns if c != "resource_name"]
    return (status.groupBy("resource_name")
            .agg(F.max_by(F.struct(*cols), "observed_ts").alias("s"))
            .select("resource_name", "s.*"))


def with_times(status: DataFrame) -> DataFrame:
    return (status.withColumn("start_ts", epoch_millis(F.col("start_time")))
            .withColumn("update_ts", epoch_millis(F.col("update_time"))))


def latest_run_status(status: DataFrame) -> DataFrame:
    """The current snapshot of the most recently created resource (one row).

    Two global ``max`` aggregates of structs: both are partial per task.
    """
    newest = status.agg(F.max(F.struct("created_ts", "resource_name")).alias("m")) \
                   .select(F.col("m.resource_name").alias("newest"))
    of_newest = status.join(newest, status["resource_name"] == newest["newest"], "left_semi")
    cols = ["resource_name", "created_ts", "job_id", "job_name", "state", "start_time",
            "update_time", "error"]
    snap = of_newest.agg(F.max_by(F.struct(*cols), "observed_ts").alias("s")).select("s.*")
    return with_times(snap).select("resource_name", "created_ts", "job_id", "job_name",
                                   "state", "start_ts", "update_ts", "error")


def current_status(status: DataFrame) -> DataFrame:
    """One row per resource holding its newest snapshot."""
    return (with_times(latest_snapshots(status))
            .select("resource_name", "observed_ts", "created_ts", "job_id", "state",
                    "start_ts", "update_ts", "error"))


def run_durations(status: DataFrame) -> DataFrame:
    """How long each finished, failed or cancelled run ran."""
    latest = with_times(latest_snapshots(status))
    secs = (F.unix_micros("update_ts") - F.unix_micros("start_ts")) / F.lit(1e6)
    return (latest.where(F.col("state").isin(*FINAL_STATES) & F.col("start_time").isNotNull())
            .select("resource_name", "job_id", "state", "start_ts",
                    F.col("update_ts").alias("end_ts"), secs.alias("duration_seconds")))


def failed_runs(status: DataFrame) -> DataFrame:
    """Runs whose latest snapshot is FAILED, with the reported error."""
    latest = with_times(latest_snapshots(status))
    return (latest.where(F.col("state") == "FAILED")
            .select("resource_name", "job_id", "job_name", "start_ts",
                    F.col("update_ts").alias("failed_ts"), "error"))


def state_history(status: DataFrame) -> DataFrame:
    """The states each resource went through, with when each was first seen.

    The predecessor's state and the entry number come from segmented scans
    (per day of observations), so a long-lived resource observed for months
    is never ordered in one task.
    """
    snaps = (status.select("resource_name", "observed_ts", "state")
             .dropDuplicates(["resource_name", "observed_ts"])
             .withColumn("obs_us", F.unix_micros("observed_ts")))
    day = F.floor(F.col("obs_us") / F.lit(86_400_000_000))
    prev = previous_in_order(snaps, ["resource_name"], ["obs_us"], ["state"], day)
    changed = F.col("prev_obs_us").isNull() | ~F.col("prev_state").eqNullSafe(F.col("state"))
    entries = (prev.where(changed)
               .select("resource_name", "obs_us", "observed_ts", "state",
                       F.lit(1).cast("bigint").alias("one")))
    numbered = running_sum(entries, ["resource_name"], "obs_us", "one", "seq",
                           segment=F.floor(F.col("obs_us") / F.lit(86_400_000_000)))
    return numbered.select("resource_name", F.col("seq").cast("int").alias("seq"), "state",
                           F.col("observed_ts").alias("since"))


def missed_schedules(spark: SparkSession, status: DataFrame,
                     start: dt.datetime = WEEK_START, end: dt.datetime = WEEK_END) -> DataFrame:
    """Minutes of the once-a-minute schedule in which no router run was created."""
    lo = _micros(start) // 60_000_000
    hi = _micros(end) // 60_000_000
    minutes = spark.range(lo, hi).select((F.col("id") * 60).alias("m"))
    created = (status.where(F.col("resource_name").startswith(ROUTER_PREFIX))
               .select((F.floor(F.unix_micros("created_ts") / F.lit(60_000_000)) * 60)
                       .cast("bigint").alias("m"))
               .distinct())
    return (minutes.join(created, "m", "left_anti")
            .select(F.timestamp_seconds("m").alias("minute_ts")))


def run_intervals(status: DataFrame, open_end: dt.datetime = WEEK_END) -> DataFrame:
    """Runs as half-open [start_ts, end_ts) running intervals.

    A run is a resource's latest snapshot with a start time; it ends at its
    update time when final, otherwise at ``open_end``.
    """
    latest = with_times(latest_snapshots(status)).where(F.col("start_time").isNotNull())
    end = F.when(F.col("state").isin(*FINAL_STATES), F.col("update_ts")) \
           .otherwise(F.lit(open_end))
    return latest.select("resource_name", "start_ts", end.alias("end_ts")) \
                 .where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())


def running_per_step(spark: SparkSession, status: DataFrame, start: dt.datetime = WEEK_START,
                     end: dt.datetime = WEEK_END, step_seconds: int = 60,
                     open_end: dt.datetime = WEEK_END) -> DataFrame:
    """Runs running at each grid time ``start + k*step <= end``.

    A run counts at t when start_ts <= t < end_ts, so it adds +1 at the first
    grid index at or after its start and -1 at the first at or after its end.
    Deltas are summed per index, and a segmented prefix sum over the grid
    (its size set by the range and step, not by the data) gives the count.
    """
    lo, step = _micros(start), step_seconds * 1_000_000
    n = (_micros(end) - lo) // step
    # A run that starts after the end given to open runs has no time in range.
    runs = run_intervals(status, open_end).where(F.col("start_ts") < F.col("end_ts"))

    def first_index(ts):
        return F.greatest(F.ceil((F.unix_micros(ts) - F.lit(lo)) / F.lit(step)), F.lit(0)) \
                .cast("bigint")

    deltas = (runs.select(F.inline(F.array(
                  F.struct(first_index(F.col("start_ts")).alias("k"), F.lit(1).alias("d")),
                  F.struct(first_index(F.col("end_ts")).alias("k"), F.lit(-1).alias("d")))))
              .where(F.col("k") <= n)
              .groupBy("k").agg(F.sum("d").alias("d")))
    grid = spark.range(0, n + 1).withColumnRenamed("id", "k")
    # Prefix sum over the grid, per day of grid steps, stitched across days.
    per_day = max(1, 86_400 // step_seconds)
    filled = (grid.join(deltas, "k", "left")
              .select("k", F.coalesce("d", F.lit(0)).cast("bigint").alias("d")))
    return (running_sum(filled, [], "k", "d", "running",
                        segment=F.floor(F.col("k") / F.lit(per_day)))
            .where(F.col("running") > 0)
            .select(F.timestamp_micros(F.lit(lo) + F.col("k") * F.lit(step)).alias("step_ts"),
                    F.col("running").cast("bigint").alias("running")))


def peak_running_per_hour(spark: SparkSession, status: DataFrame,
                          open_end: dt.datetime = WEEK_END) -> DataFrame:
    """Per UTC hour, the greatest number of runs running at one instant.

    The count only changes at run starts and ends.  Per hour it is the count
    just before the hour plus the prefix sum of that hour's changes, checked
    at the hour's start and after every change inside it.  Hours are
    independent, so the sweep is partitioned by hour; the count before each
    hour comes from a segmented prefix sum over hourly net changes.
    """
    runs = run_intervals(status, open_end).where(F.col("start_ts") < F.col("end_ts"))
    events = runs.select(F.inline(F.array(
        F.struct(F.col("start_ts").alias("t"), F.lit(1).alias("d")),
        F.struct(F.col("end_ts").alias("t"), F.lit(-1).alias("d")))))
    per_instant = events.groupBy("t").agg(F.sum("d").alias("d")) \
                        .withColumn("hour", utc_hour(F.col("t")))
    hourly = per_instant.groupBy("hour").agg(F.sum("d").alias("net"))
    bounds = events.agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    hours = (bounds.select(F.explode(F.sequence(
                 F.unix_micros(utc_hour(F.col("lo"))), F.unix_micros(utc_hour(F.col("hi"))),
                 F.lit(3_600_000_000))).alias("hour_us"))
             .select(F.timestamp_micros("hour_us").alias("hour")))
    # Count just before each hour: an exclusive prefix sum of hourly net
    # changes, per day of hours and stitched across days.
    nets = (hours.join(hourly, "hour", "left")
            .select("hour", F.coalesce("net", F.lit(0)).cast("bigint").alias("net")))
    before = (running_sum(nets, [], "hour", "net", "upto", segment=utc_day(F.col("hour")))
              .select("hour", (F.col("upto") - F.col("net")).alias("before")))
    # Prefix sum of changes inside each hour, segmented per minute.
    timed = per_instant.withColumn("t_us", F.unix_micros("t")).withColumn("d", F.col("d").cast("bigint"))
    inside = (running_sum(timed, ["hour"], "t_us", "d", "cum",
                          segment=F.floor(F.col("t_us") / F.lit(60_000_000)))
              .groupBy("hour").agg(F.max("cum").alias("max_cum"),
                                   F.max(F.col("t") == F.col("hour")).alias("at_start")))
    # The count just before the hour holds at its first instant unless a
    # change happens exactly then (that change is inside max_cum).
    held = F.when(~F.coalesce(F.col("at_start"), F.lit(False)), F.col("before"))
    peak = F.greatest(held, F.col("before") + F.col("max_cum"))
    return (before.join(inside, "hour", "left")
            .select("hour", peak.cast("bigint").alias("peak_running"))
            .where(F.col("peak_running") > 0))
