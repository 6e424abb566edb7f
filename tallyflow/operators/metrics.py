"""Range queries over scraped counter samples, as a dashboard evaluates them.

A series is one (metric, job_id, task_name, subtask_index, task_attempt,
instance) of one scraper replica.  Its value at grid step ``t`` is the value of
its newest sample in ``(t - lookback, t]``; a null sample marks the series
stale.  Each sample therefore holds over ``[ts, min(next_ts, ts + lookback))``
and is expanded only onto the grid steps inside that interval, so the work
grows with the samples, never with series x steps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.operators.ordered import previous_in_order, running_sum
from tallyflow.sources.tables import SERIES_LABELS

ERROR_COUNTER = "task_operator_linerouter_error_counter"
SUCCESS_COUNTER = "task_operator_linerouter_success_counter"
RUNNING_JOBS = "jobmanager_running_jobs"

DEFAULT_FROM = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
DEFAULT_TO = dt.datetime(2024, 3, 11, tzinfo=dt.timezone.utc)


def _micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


_DAY_US = 86_400_000_000


def series_id(*labels: str) -> Column:
    """A non-null id for a series: its labels as JSON (a null label is left out,
    so it stays distinct from the text "null")."""
    return F.to_json(F.struct(*[F.col(c) for c in labels]))


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Collapse exact copies: rows equal in series, replica and time are copies."""
    return samples.dropDuplicates([*SERIES_LABELS, "replica", "sample_ts"])


def series_values(samples: DataFrame, replica: str = "prom-a",
                  start: dt.datetime = DEFAULT_FROM, end: dt.datetime = DEFAULT_TO,
                  step_seconds: int = 5, lookback_seconds: int = 300,
                  metrics: Sequence[str] | None = None) -> DataFrame:
    """Each series' value at every grid step ``start + k*step <= end``.

    Columns: step_ts, the six series labels, value.  Steps where a series
    has no value (no sample in the lookback, or a stale marker) give no row.
    """
    lo, hi = _micros(start), _micros(end)
    step, look = step_seconds * 1_000_000, lookback_seconds * 1_000_000
    n_steps = (hi - lo) // step
    rows = samples.where(F.col("replica") == replica)
    if metrics:
        rows = rows.where(F.col("metric").isin(*metrics))
    # Only samples that can be the newest in some step's lookback.
    ts_us = F.unix_micros("sample_ts")
    rows = rows.where((ts_us > F.lit(lo - look)) & (ts_us <= F.lit(hi)))
    rows = distinct_samples(rows)
    # Next sample of the same series: the predecessor in descending time,
    # from a segmented scan (per day), so one busy series is never one task.
    keyed = rows.select(*SERIES_LABELS, "value", ts_us.alias("ts_us"),
                        series_id(*SERIES_LABELS).alias("__series"),
                        (-ts_us).alias("__neg_us"))
    ordered = previous_in_order(keyed, ["__series"], ["__neg_us"], [],
                                F.floor(F.col("__neg_us") / F.lit(_DAY_US)))
    held = (ordered.withColumn("next_us", -F.col("prev___neg_us"))
            .where(F.col("value").isNotNull()))
    until = F.least(F.coalesce("next_us", F.lit(hi + look)), F.col("ts_us") + F.lit(look))
    # Grid index range of [ts, until): first k with t >= ts, last k with t < until.
    k_lo = F.greatest(F.ceil((F.col("ts_us") - F.lit(lo)) / F.lit(step)), F.lit(0))
    k_hi = F.least(F.ceil((until - F.lit(lo)) / F.lit(step)) - 1, F.lit(n_steps))
    spans = held.select(*SERIES_LABELS, "value",
                        k_lo.cast("bigint").alias("k_lo"), k_hi.cast("bigint").alias("k_hi"))
    return (spans.where(F.col("k_lo") <= F.col("k_hi"))
            .select(*SERIES_LABELS, "value",
                    F.explode(F.sequence("k_lo", "k_hi")).alias("k"))
            .select(F.timestamp_micros(F.lit(lo) + F.col("k") * F.lit(step)).alias("step_ts"),
                    *SERIES_LABELS, "value"))


@dataclass
class DashboardRefresh:
    """Everything one dashboard refresh shows."""

    steps: DataFrame       # per step: both counter totals, running jobs, failing series
    series: DataFrame      # per series and step: its value
    failing: DataFrame     # per series and step: error counter values above zero
    indicator: DataFrame   # one row: last failing value and its colour


def refresh(samples: DataFrame, start: dt.datetime = DEFAULT_FROM,
            end: dt.datetime = DEFAULT_TO, step_seconds: int = 5,
            lookback_seconds: int = 300, replica: str = "prom-a") -> DashboardRefresh:
    """All panels of one refresh over ``[start, end]`` from one series expansion."""
    series = series_values(samples, replica, start, end, step_seconds, lookback_seconds)
    failing = error_filter(series)
    return DashboardRefresh(dashboard_steps(series), series, failing, error_indicator(failing))


def live_range(now: dt.datetime, range_seconds: int = 300,
               step_seconds: int = 5) -> tuple[dt.datetime, dt.datetime]:
    """The range a live refresh at ``now`` shows: the last five minutes,
    with the end aligned down to the step grid."""
    end_us = _micros(now) // (step_seconds * 1_000_000) * (step_seconds * 1_000_000)
    end = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=end_us)
    return end - dt.timedelta(seconds=range_seconds), end


def live_refreshes(samples: DataFrame, replica: str = "prom-a", start: dt.datetime = DEFAULT_FROM,
                   end: dt.datetime = DEFAULT_TO, step_seconds: int = 5, lookback_seconds: int = 300,
                   range_seconds: int = 300) -> DataFrame:
    """What the dashboard shows at every step: a refresh over the steps of the last ``range_seconds``.

    Ranges of neighbouring refreshes share most of their steps, so no refresh
    looks at its range again.  A failing series counts from a failing step on,
    until its next one or the end of the range that begins there; these changes
    are added up along the grid.  All tables but the series' own values have a
    row per step at most.
    """
    lo, step = _micros(start), step_seconds * 1_000_000
    steps, width = (_micros(end) - lo) // step, range_seconds // step_seconds
    number = ((F.unix_micros("step_ts") - F.lit(lo)) / F.lit(step)).cast("bigint")
    series = series_values(samples, replica, start, end, step_seconds, lookback_seconds).withColumn("k", number)
    failing = (F.col("metric") == ERROR_COUNTER) & (F.col("value") > 0)
    label = F.struct("job_id", "subtask_index", "task_attempt", "instance", "value")
    shown = {ERROR_COUNTER: "error_total", SUCCESS_COUNTER: "success_total", RUNNING_JOBS: "running_jobs"}
    per_step = series.groupBy("k").agg(
        *(F.sum(F.when(F.col("metric") == m, F.col("value"))).alias(n) for m, n in shown.items()),
        F.max(F.when(failing, label)).alias("top"))

    day = 86_400 // step_seconds
    later = series.where(failing).select(series_id(*SERIES_LABELS).alias("series"), (-F.col("k")).alias("back"))
    until = F.least(F.coalesce(-F.col("prev_back"), F.lit(steps + width + 1)), F.lit(width + 1) - F.col("back"))
    changes = (previous_in_order(later, ["series"], ["back"], [], F.floor(F.col("back") / F.lit(day)))
               .select(F.inline(F.array(F.struct((-F.col("back")).alias("k"), F.lit(1).alias("change")),
                                        F.struct(until.alias("k"), F.lit(-1).alias("change")))))
               .groupBy("k").agg(F.sum("change").alias("change")))
    grid = samples.sparkSession.range(steps + 1).toDF("k").join(changes, "k", "left").join(per_step, "k", "left")
    counted = running_sum(grid.withColumn("change", F.coalesce("change", F.lit(0))), [], "k", "change",
                          "failing_series", F.floor(F.col("k") / F.lit(day)))
    # Each day also gets the last steps of the day before, which its first ranges cover.
    own = F.floor(F.col("k") / F.lit(day))
    spread = counted.withColumn("day", F.explode(F.array_distinct(F.array(
        own, F.floor((F.col("k") + width) / F.lit(day))))))
    covered = Window.partitionBy("day").orderBy("k").rangeBetween(-width, 0)
    last = F.max(F.when(F.col("top").isNotNull(), F.struct("k", "top"))).over(covered)
    value = F.col("last.top.value")
    return spread.withColumn("last", last).where(F.col("day") == own).select(
        F.timestamp_micros(F.lit(lo) + F.col("k") * F.lit(step)).alias("refresh_ts"), value.alias("indicator"),
        F.when(value >= 1, F.lit("red")).otherwise(F.lit("green")).alias("colour"),
        "failing_series", *shown.values())


def error_filter(series: DataFrame, metric: str = ERROR_COUNTER) -> DataFrame:
    """Series values of one metric that are above zero."""
    return series.where((F.col("metric") == metric) & (F.col("value") > 0))


def counter_totals(series: DataFrame) -> DataFrame:
    """Per step: error and success counters summed over all series."""
    return (series.groupBy("step_ts")
            .agg(F.sum(F.when(F.col("metric") == ERROR_COUNTER, F.col("value"))).alias("error_total"),
                 F.sum(F.when(F.col("metric") == SUCCESS_COUNTER, F.col("value"))).alias("success_total"))
            .where(F.col("error_total").isNotNull() | F.col("success_total").isNotNull()))


def running_jobs(series: DataFrame) -> DataFrame:
    """Per step: the job manager's running-jobs gauge summed over series."""
    return (series.where(F.col("metric") == RUNNING_JOBS)
            .groupBy("step_ts").agg(F.sum("value").alias("running_jobs")))


def dashboard_steps(series: DataFrame) -> DataFrame:
    """One dashboard refresh per step: both counter totals, running jobs and
    the number of failing error series."""
    metric = F.col("metric")
    return (series.groupBy("step_ts")
            .agg(F.sum(F.when(metric == ERROR_COUNTER, F.col("value"))).alias("error_total"),
                 F.sum(F.when(metric == SUCCESS_COUNTER, F.col("value"))).alias("success_total"),
                 F.sum(F.when(metric == RUNNING_JOBS, F.col("value"))).alias("running_jobs"),
                 F.count_if((metric == ERROR_COUNTER) & (F.col("value") > 0))
                 .alias("errors_above_zero")))


def error_indicator(failing: DataFrame) -> DataFrame:
    """The last failing value in the range and its colour (one row).

    A global ``max`` over (step_ts, labels) structs: partial per task, so
    nothing is sorted or gathered.
    """
    last = failing.agg(F.max(F.struct("step_ts", "job_id", "subtask_index", "task_attempt",
                                      "instance", "value")).alias("last"))
    value = F.col("last.value")
    return last.select(value.alias("value"),
                       F.when(value >= 1, F.lit("red")).otherwise(F.lit("green")).alias("colour"))


def error_share(totals: DataFrame) -> DataFrame:
    both = F.col("error_total") + F.col("success_total")
    return (totals.where(F.col("error_total").isNotNull() & F.col("success_total").isNotNull()
                         & (both > 0))
            .select("step_ts", (F.col("error_total") / both).alias("error_share")))


def alert_episodes(totals: DataFrame, start: dt.datetime = DEFAULT_FROM,
                   step_seconds: int = 5, threshold: float = 0.0) -> DataFrame:
    """Maximal runs of consecutive grid steps whose error total is above ``threshold``.

    Gaps and islands: a step's index minus its rank among alerting steps is
    constant inside a run.  The rank is a running count from a segmented
    scan (per day of steps), so no single task orders the whole range.
    """
    lo, step = _micros(start), step_seconds * 1_000_000
    per_day = max(1, 86_400 // step_seconds)
    alerting = (totals.where(F.col("error_total").isNotNull()
                             & (F.col("error_total") > F.lit(threshold)))
                .select("step_ts", "error_total",
                        ((F.unix_micros("step_ts") - F.lit(lo)) / F.lit(step)).cast("bigint").alias("k"),
                        F.lit(1).cast("bigint").alias("one")))
    ranked = running_sum(alerting, [], "k", "one", "rank",
                         segment=F.floor(F.col("k") / F.lit(per_day)))
    return (ranked.groupBy((F.col("k") - F.col("rank")).alias("island"))
            .agg(F.min("step_ts").alias("episode_start"), F.max("step_ts").alias("episode_end"),
                 F.count(F.lit(1)).alias("steps"), F.max("error_total").alias("peak"))
            .drop("island"))


def last_counts(samples: DataFrame, replica: str = "prom-a") -> DataFrame:
    """The last published value of each counter series and its time, of each subtask's latest attempt."""
    names = {SUCCESS_COUNTER: "success_counter", ERROR_COUNTER: "error_counter"}
    rows = distinct_samples(samples.where((F.col("replica") == replica)
                                          & F.col("metric").isin(*names)))
    with_value = F.when(F.col("value").isNotNull(), F.col("sample_ts"))
    per_series = (rows.groupBy(*SERIES_LABELS)
                  .agg(F.max_by("value", with_value).alias("last_value"), F.max(with_value).alias("last_ts")))
    # A run has few series.
    top = F.max("task_attempt").over(Window.partitionBy("job_id", "subtask_index"))
    counter = F.when(F.col("metric") == SUCCESS_COUNTER, F.lit("success_counter")) \
               .otherwise(F.lit("error_counter"))
    return (per_series.withColumn("top", top)
            .where(F.col("task_attempt").eqNullSafe(F.col("top")) & F.col("last_value").isNotNull())
            .select("job_id", counter.alias("counter"), "last_value", "last_ts"))


def counter_finals(samples: DataFrame, replica: str = "prom-a") -> DataFrame:
    """Per run and counter: the last published value summed over subtasks,
    counting only each subtask's latest task attempt."""
    return last_counts(samples, replica).groupBy("job_id", "counter").agg(F.sum("last_value").alias("final_value"))


def stale_series(samples: DataFrame, replica: str = "prom-a") -> DataFrame:
    """Per series: first sample, last value and when it was marked stale.

    Two grouped aggregates and a join on the series id: partial aggregation
    absorbs busy series, and AQE splits a skewed join partition.
    """
    rows = (distinct_samples(samples.where(F.col("replica") == replica))
            .withColumn("__series", series_id(*SERIES_LABELS)))
    with_value = F.when(F.col("value").isNotNull(), F.col("sample_ts"))
    summary = (rows.groupBy("__series", *SERIES_LABELS)
               .agg(F.min("sample_ts").alias("first_ts"),
                    F.max(with_value).alias("last_value_ts"),
                    F.max_by("value", with_value).alias("last_value"))
               .where(F.col("last_value_ts").isNotNull()))
    markers = rows.where(F.col("value").isNull()).select("__series", "sample_ts")
    stale = (markers.join(summary.select("__series", "last_value_ts"), "__series")
             .where(F.col("sample_ts") > F.col("last_value_ts"))
             .groupBy("__series").agg(F.min("sample_ts").alias("stale_ts")))
    return (summary.join(stale, "__series", "left")
            .select(*SERIES_LABELS, "first_ts", "last_value_ts", "last_value", "stale_ts"))


def scrape_gaps(samples: DataFrame, max_gap_seconds: float = 10.0) -> DataFrame:
    """Consecutive samples of a series and replica further apart than ``max_gap_seconds``."""
    rows = distinct_samples(samples)
    keys = [*SERIES_LABELS, "replica"]
    keyed = rows.select(*keys, "sample_ts", F.unix_micros("sample_ts").alias("ts_us"),
                        series_id(*keys).alias("__series"))
    ordered = previous_in_order(keyed, ["__series"], ["ts_us"], [],
                                F.floor(F.col("ts_us") / F.lit(_DAY_US)))
    gap = (F.col("ts_us") - F.col("prev_ts_us")) / F.lit(1e6)
    return (ordered.withColumn("gap_seconds", gap)
            .where(F.col("gap_seconds") > F.lit(float(max_gap_seconds)))
            .select(*keys, F.timestamp_micros("prev_ts_us").alias("gap_start"),
                    F.col("sample_ts").alias("gap_end"), "gap_seconds"))


def merge_replicas(samples: DataFrame, primary: str = "prom-a", secondary: str = "prom-b",
                   tolerance_seconds: int = 5) -> DataFrame:
    """All primary samples plus secondary samples the primary missed.

    A secondary sample is kept when its series has no primary sample within
    ``tolerance_seconds`` of it.  The band condition becomes an equi-join:
    primary samples are copied into their own and both neighbouring time
    buckets of width ``tolerance``, and the anti-join matches by series and
    bucket before checking the distance.
    """
    tol = tolerance_seconds * 1_000_000
    rows = distinct_samples(samples.where(F.col("replica").isin(primary, secondary)))
    a = rows.where(F.col("replica") == primary)
    b = rows.where(F.col("replica") == secondary)
    bucket = F.floor(F.unix_micros("sample_ts") / F.lit(tol)).cast("bigint")
    a_band = a.select(*[F.col(c).alias(f"a_{c}") for c in SERIES_LABELS],
                      F.unix_micros("sample_ts").alias("a_us"),
                      F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("a_bucket"))
    b_keyed = b.withColumn("b_bucket", bucket)
    cond = [b_keyed[c].eqNullSafe(a_band[f"a_{c}"]) for c in SERIES_LABELS]
    cond += [b_keyed["b_bucket"] == a_band["a_bucket"],
             F.abs(F.unix_micros(b_keyed["sample_ts"]) - a_band["a_us"]) <= F.lit(tol)]
    missed = b_keyed.join(a_band, cond, "left_anti").drop("b_bucket")
    cols = ["sample_ts", *SERIES_LABELS, "replica", "value"]
    return a.select(*cols).unionByName(missed.select(*cols))
