"""Per-user counter sums: whole-topic, tumbling windows, days and rollups.

All sums are grouped hash aggregates, planned as a partial sum before the
shuffle and a final sum after it, so a hot user is pre-aggregated in every
task and never concentrates raw rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import (LOG_PREFIX, json_line, utc_day, utc_hour,
                                      window_start, wrap_int32)
from tallyflow.operators.ordered import running_sum

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1


def keyed_sum(events: DataFrame) -> DataFrame:
    """Sum of counters per exact user text over all events."""
    return events.groupBy("user").agg(F.sum(F.col("counter").cast("bigint")).alias("total"))


def window_sum(events: DataFrame, length_seconds: int = 5, ts: str = "arrival_ts") -> DataFrame:
    """Counter sums per epoch-aligned tumbling window and user.

    Columns: window_start, window_end, user, total (BIGINT), messages.
    """
    start = window_start(F.col(ts), length_seconds)
    return (events.groupBy(start.alias("window_start"), "user")
            .agg(F.sum(F.col("counter").cast("bigint")).alias("total"),
                 F.count(F.lit(1)).alias("messages"))
            .select("window_start",
                    F.timestamp_micros(F.unix_micros("window_start")
                                       + F.lit(int(length_seconds * 1_000_000)))
                    .alias("window_end"),
                    "user", "total", "messages"))


def wrapped_window_sum(events: DataFrame, length_seconds: int = 5) -> DataFrame:
    """Window totals as 32-bit wrap-around addition would report them."""
    return (window_sum(events, length_seconds)
            .select("window_start", "user", wrap_int32(F.col("total")).alias("total")))


def overflowing_windows(events: DataFrame, length_seconds: int = 5) -> DataFrame:
    """Window totals outside the 32-bit range, with the wrapped value."""
    return (window_sum(events, length_seconds)
            .where((F.col("total") < INT32_MIN) | (F.col("total") > INT32_MAX))
            .select("window_start", "user", "total",
                    wrap_int32(F.col("total")).alias("wrapped")))


def json_lines(totals: DataFrame) -> DataFrame:
    """Render window totals as the aggregate job's JSON line and its log form."""
    line = json_line(F.col("user"), F.col("total"))
    return totals.select("window_start", "user", line.alias("line"),
                         F.concat(F.lit(LOG_PREFIX), line).alias("log_line"))


def daily_totals(events: DataFrame) -> DataFrame:
    """Per UTC day and user: counter total and message count."""
    return (events.groupBy(utc_day(F.col("arrival_ts")).alias("day"), "user")
            .agg(F.sum(F.col("counter").cast("bigint")).alias("total"),
                 F.count(F.lit(1)).alias("messages")))


def running_totals(events: DataFrame, length_seconds: int = 5) -> DataFrame:
    """Each user's cumulative total across successive windows.

    The prefix sum is split by day so one very active user is sorted in
    many tasks, then each day is offset by the user's earlier days.
    """
    totals = window_sum(events, length_seconds).select("window_start", "user", "total")
    return running_sum(totals, ["user"], "window_start", "total", "running_total",
                       segment=utc_day(F.col("window_start")))


def top_users_per_hour(events: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """The ``k`` users with the largest totals in each UTC hour.

    Ranks are positions without ties: total descending, then user by code
    point.  A distributed top-k: users are first ranked within (hour, hash
    bucket of the user), keeping ``k`` per bucket, and only those winners are
    ranked per hour, so no task sorts all of an hour's users.
    """
    hourly = (events.groupBy(utc_hour(F.col("arrival_ts")).alias("hour"), "user")
              .agg(F.sum(F.col("counter").cast("bigint")).alias("total")))
    order = [F.desc("total"), F.asc("user")]
    local = Window.partitionBy("hour", F.pmod(F.xxhash64("user"), F.lit(buckets))).orderBy(*order)
    winners = hourly.withColumn("r", F.row_number().over(local)).where(F.col("r") <= k)
    w = Window.partitionBy("hour").orderBy(*order)
    return (winners.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("hour", F.col("rank").cast("int").alias("rank"), "user", "total"))


def user_shares(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users whose share of accepted messages is at least ``min_share``.

    The grand total is a scalar subquery over the per-user counts, computed
    once and broadcast as a value, so no task ever holds all users; the
    subquery reuses the per-user shuffle instead of reading the input again.
    """
    per_user = events.groupBy("user").agg(F.count(F.lit(1)).alias("messages"))
    total = per_user.select(F.sum("messages")).scalar()
    return (per_user.withColumn("share", F.col("messages") / total)
            .where(F.col("share") >= F.lit(min_share))
            .select("user", "messages", "share"))


def heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users with at least ``min_share`` of accepted messages, with their counts.

    Counts come from a partial-then-final hash aggregate, so each task holds
    at most one counter per distinct user it has seen, and the result is exact.
    """
    return (user_shares(events, min_share)
            .select("user", F.col("messages").alias("messages_estimate")))


def distinct_users_per_hour(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC hour."""
    return (events.groupBy(utc_hour(F.col("arrival_ts")).alias("hour"))
            .agg(F.approx_count_distinct("user", rsd).cast("double").alias("distinct_users")))


def counter_quantiles_per_hour(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of counters per UTC hour."""
    q = F.percentile_approx("counter", [0.5, 0.99], accuracy)
    return (events.groupBy(utc_hour(F.col("arrival_ts")).alias("hour"))
            .agg(q.alias("q"))
            .select("hour", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p99")))


def near_duplicate_users(events: DataFrame) -> DataFrame:
    """User texts that differ only in case or surrounding white space.

    Users are first counted per exact text (a partial aggregate absorbs hot
    users), so the per-name grouping sees one row per distinct text.
    """
    per_text = events.groupBy("user").agg(F.count(F.lit(1)).alias("n"))
    trimmed = F.regexp_replace("user", r"^[\p{IsWhite_Space}\x1c-\x1f]+|[\p{IsWhite_Space}\x1c-\x1f]+$", "")
    return (per_text.withColumn("normalized", F.lower(trimmed))
            .groupBy("normalized")
            .agg(F.sort_array(F.collect_list("user")).alias("variants"),
                 F.sum("n").alias("messages"))
            .where(F.size("variants") >= 2))
