"""Which trigger of a live stream read each message, and which messages none did.

A trigger log has a row per trigger and topic partition with the range of
offsets that it read.  Messages find their range by one ordered scan of both,
cut into stretches of offsets so that no partition is a single task.  No message
is compared with ranges other than those around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import json_line
from tallyflow.operators.windows import window_sum

_PLACE = ["topic", "partition", "stretch"]
_RANGE = "array<struct<trigger_ts: timestamp, from_offset: bigint, until_offset: bigint>>"


def _ranges(triggers: DataFrame, stretch: int) -> DataFrame:
    """Ranges cut at the stretches' borders; those that overlap are one row with all of them."""
    first, until = F.col("from_offset"), F.col("until_offset")
    cut = (triggers.where(first < until)
           .groupBy("topic", F.col("partition").cast("int").alias("partition"), "from_offset", "until_offset")
           .agg(F.min("trigger_ts").alias("trigger_ts"))
           .withColumn("stretch", F.explode(F.sequence(F.floor(first / stretch), F.floor((until - 1) / stretch))))
           .withColumns({"from_offset": F.greatest(first, F.col("stretch") * stretch),
                         "until_offset": F.least(until, (F.col("stretch") + 1) * stretch)}))
    order = Window.partitionBy(*_PLACE).orderBy("from_offset", "until_offset")
    reached = F.max("until_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(reached > first, 0).otherwise(1)
    return (cut.withColumn("apart", apart).withColumn("island", F.sum("apart").over(order))
            .groupBy(*_PLACE, "island")
            .agg(F.min("from_offset").alias("offset"),
                 F.collect_list(F.struct("trigger_ts", "from_offset", "until_offset")).alias("ranges")))


def read_by(messages: DataFrame, triggers: DataFrame, stretch: int = 50_000) -> DataFrame:
    """Add ``trigger_ts``, the earliest trigger that read each message; null if none did.

    ``messages`` has ``topic``, ``partition`` and ``offset``; ``triggers`` has
    ``topic``, ``partition``, ``trigger_ts``, ``from_offset`` and ``until_offset``
    (exclusive).  Ranges may overlap or repeat; empty ones read nothing.
    """
    names = messages.columns
    rows = messages.withColumns({"stretch": F.floor(F.col("offset") / stretch), "ranges": F.lit(None).cast(_RANGE)})
    both = rows.unionByName(_ranges(triggers, stretch).drop("island"), allowMissingColumns=True)
    order = Window.partitionBy(*_PLACE).orderBy("offset", F.col("ranges").isNull())
    around = F.last("ranges", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    offset = F.col("offset")
    reading = F.filter("around", lambda r: (r["from_offset"] <= offset) & (offset < r["until_offset"]))
    return (both.withColumn("around", around).where("ranges IS NULL")
            .select(*names, F.array_min(F.transform(reading, lambda r: r["trigger_ts"])).alias("trigger_ts")))


def live_totals(events: DataFrame, triggers: DataFrame) -> DataFrame:
    """Each user's total per trigger, from accepted events and the trigger log."""
    read = read_by(events.select("topic", "partition", "offset", "user", "counter"), triggers)
    return (read.where("trigger_ts IS NOT NULL").groupBy("trigger_ts", "user")
            .agg(F.sum(F.col("counter").cast("bigint")).alias("total")))


def offset_gaps(triggers: DataFrame) -> DataFrame:
    """Ranges of offsets that no trigger read although a later one of the partition did read.

    The log has a row per trigger, however many messages it read, so a
    partition's ranges fit one task.
    """
    order = Window.partitionBy("topic", "partition").orderBy("from_offset", "until_offset")
    reached = F.max("until_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    # What came before the first range was never read either.
    return (triggers.where("from_offset < until_offset")
            .select("topic", "partition", F.coalesce(reached, F.lit(0)).alias("gap"), "from_offset")
            .where("gap < from_offset")
            .select("topic", "partition", F.col("gap").alias("from_offset"),
                    F.col("from_offset").alias("until_offset")))


def within(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The messages whose offsets lie in one of the ``ranges`` of their partition."""
    marked = read_by(messages, ranges.withColumn("trigger_ts", F.timestamp_seconds(F.lit(0))))
    return marked.where("trigger_ts IS NOT NULL").drop("trigger_ts")


def skipped_totals(events: DataFrame, gaps: DataFrame, length_seconds: int = 5) -> DataFrame:
    """Totals of accepted events in the ``gaps``, per window of their own time and user, with JSON lines."""
    return window_sum(within(events, gaps), length_seconds).select(
        "window_start", "user", "total", json_line(F.col("user"), F.col("total")).alias("line"))
