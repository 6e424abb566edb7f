"""Streaming counter aggregation with exactly-once, resumable outputs.

Three shapes, all Structured Streaming over a Kafka-shaped stream (the live
topic, or a folder of Parquet files in the same schema):

* ``start_window_totals``: stateful window sums in update mode.  Window state
  and source positions live in the checkpoint, so a restart on the same
  checkpoint resumes with no loss and no double count; each micro-batch's
  updated totals are written under its batch id, and the newest emission of
  a (window, user) is its full total.
* ``start_merged_totals``: stateless per-batch partial sums, written under
  their batch id and folded by key on read, so late rows correct old windows
  of any age without keeping state.
* ``start_with_dead_letter``: the partial sums plus every rejected message,
  routed from the same read to hourly dead-letter folders.

Batch outputs are keyed by stream and batch: a batch replayed after a failure
replaces its own earlier attempt, and a stream with a new checkpoint on the same
target adds to what is there.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.text import hour_bucket, json_line, window_start
from tallyflow.operators.events import decoded
from tallyflow.sources.topic import DEFAULT_TOPIC
from tallyflow.streaming.commits import BATCH_SCHEMA, stream_identity, write_batch


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def spread_stream(records: DataFrame, partitions: int | None) -> DataFrame:
    """Round-robin a stream whose source yields few partitions (a small file
    per trigger) before the CPU-heavy decode.  Kafka sources should use the
    ``minPartitions`` option instead and pass None here."""
    return records.repartition(partitions) if partitions else records


def start_window_totals(records: DataFrame, output_root: str, checkpoint: str,
                        topic: str = DEFAULT_TOPIC, length_seconds: int = 5,
                        trigger: dict | None = None,
                        partitions: int | None = None,
                        watermark_delay: str | None = None) -> StreamingQuery:
    """Stateful per-user window sums; emissions go to ``<output_root>/updates``
    (Parquet) and their JSON lines to ``<output_root>/lines`` (text).

    Without ``watermark_delay`` every row counts, however late, and the state
    keeps every (window, user) seen.  With it, windows older than the newest
    producer time minus the delay are evicted from state, which bounds memory
    for a long-running stream but drops rows that arrive later still; use
    ``start_merged_totals`` when unbounded lateness must be kept stateless.
    """
    events = (decoded(spread_stream(records, partitions), topic).where(F.col("reject_reason").isNull())
              .select("arrival_ts", "user", "counter"))
    if watermark_delay:
        events = events.withWatermark("arrival_ts", watermark_delay)
    # Grouping on window() of the event-time column lets a watermark evict state.
    totals = (events.groupBy(F.window("arrival_ts", f"{length_seconds} seconds"), "user")
              .agg(F.sum(F.col("counter").cast("bigint")).alias("total"))
              .select(F.col("window.start").alias("window_start"), "user", "total"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        rendered = (batch.withColumn("line", json_line(F.col("user"), F.col("total")))
                    .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            write_batch(rendered, f"{output_root}/updates", batch_id)
            write_batch(rendered.select(F.col("line").alias("value")), f"{output_root}/lines", batch_id, text=True)
        finally:
            rendered.unpersist()

    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(emit))
    return _trigger(writer, trigger).start()


def read_window_totals(spark: SparkSession, output_root: str) -> DataFrame:
    """Final totals: per window and user the newest total that each stream emitted, added up."""
    updates = spark.read.parquet(f"{output_root}/updates")
    return (updates.groupBy("window_start", "user", "stream").agg(F.max_by("total", "batch_id").alias("total"))
            .groupBy("window_start", "user").agg(F.sum("total").alias("total"))
            .withColumn("line", json_line(F.col("user"), F.col("total"))))


def _partials(events: DataFrame, length_seconds: int) -> DataFrame:
    return (events.groupBy(window_start(F.col("arrival_ts"), length_seconds).alias("window_start"),
                           "user")
            .agg(F.sum(F.col("counter").cast("bigint")).alias("total"),
                 F.count(F.lit(1)).alias("messages")))


def start_merged_totals(records: DataFrame, target: str, checkpoint: str,
                        topic: str = DEFAULT_TOPIC, length_seconds: int = 5,
                        trigger: dict | None = None) -> StreamingQuery:
    """Per-batch partial sums merged into ``target`` keyed by window and user."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        events = (decoded(batch, topic).where(F.col("reject_reason").isNull())
                  .select("arrival_ts", "user", "counter"))
        write_batch(_partials(events, length_seconds), target, batch_id)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, trigger).start()


def read_merged_totals(spark: SparkSession, target: str) -> DataFrame:
    """The merged table: batch partials folded per (window_start, user)."""
    return (spark.read.parquet(target).groupBy("window_start", "user")
            .agg(F.sum("total").alias("total"), F.sum("messages").alias("messages")))


def start_with_dead_letter(records: DataFrame, output_root: str, checkpoint: str,
                           topic: str = DEFAULT_TOPIC, length_seconds: int = 5,
                           trigger: dict | None = None) -> StreamingQuery:
    """Window totals as ``start_closing_totals`` writes them, under ``<root>/totals``,
    and rejects to ``<root>/dead_letter/bucket=<hour>``, both from one read of
    each micro-batch."""
    def route(batch: DataFrame, batch_id: int) -> None:
        # Cache only what the two outputs need; the text only for rejects.
        rows = (decoded(batch, topic)
                .select("topic", "partition", "offset", "arrival_ts", "user", "counter",
                        "reject_reason",
                        F.when(F.col("reject_reason").isNotNull(), F.col("raw")).alias("raw"))
                .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            close_windows(rows.select("arrival_ts", "user", "counter", "reject_reason"),
                          f"{output_root}/totals", batch_id, length_seconds)
            # Rejects are a small share of the batch: cluster them by hour
            # (AQE splits an oversized hour) so each folder gets few files.
            rejects = (rows.where(F.col("reject_reason").isNotNull())
                       .select("topic", "partition", "offset",
                               hour_bucket(F.col("arrival_ts")).alias("bucket"),
                               "raw", "reject_reason")
                       .hint("rebalance", "bucket"))
            write_batch(rejects, f"{output_root}/dead_letter", batch_id, "bucket")
        finally:
            rows.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route)
    return _trigger(writer, trigger).start()


def read_dead_letters(spark: SparkSession, output_root: str) -> DataFrame:
    schema = ("topic STRING, partition INT, offset BIGINT, raw STRING, reject_reason STRING, "
              f"bucket STRING, {BATCH_SCHEMA}")
    return (spark.read.schema(schema).parquet(f"{output_root}/dead_letter")
            .select("topic", "partition", "offset", "bucket", "raw", "reject_reason"))


def start_watermarked_totals(records: DataFrame, output_path: str, checkpoint: str,
                             topic: str = DEFAULT_TOPIC, length_seconds: int = 5,
                             delay: str = "10 minutes",
                             trigger: dict | None = None,
                             partitions: int | None = None) -> StreamingQuery:
    """Event-time window sums in append mode: a window is written once, when
    the watermark (newest producer time minus ``delay``) passes its end;
    rows older than the watermark are dropped, which bounds the state."""
    events = (decoded(spread_stream(records, partitions), topic)
              .where(F.col("reject_reason").isNull())
              .select("arrival_ts", "user", "counter")
              .withWatermark("arrival_ts", delay))
    totals = (events.groupBy(F.window("arrival_ts", f"{length_seconds} seconds"), "user")
              .agg(F.sum(F.col("counter").cast("bigint")).alias("total"),
                   F.count(F.lit(1)).alias("messages"))
              .select(F.col("window.start").alias("window_start"), "user", "total", "messages"))
    writer = (totals.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", output_path))
    return _trigger(writer, trigger).start()


def start_closing_totals(records: DataFrame, output_root: str, checkpoint: str,
                         topic: str = DEFAULT_TOPIC, length_seconds: int = 5,
                         trigger: dict | None = None) -> StreamingQuery:
    """Window totals whose JSON lines are emitted once each window closes.

    Without keeping state, every micro-batch:

    1. writes its partial sums under ``<root>/partials/day_index=<d>/batch_id=<n>``;
    2. advances the watermark, the newest message time seen so far (of the
       chosen topic), recorded per batch under ``<root>/marks``; a window is
       closed once the watermark reaches its end;
    3. emits, under ``<root>/emitted/batch_id=<n>`` (Parquet) and
       ``<root>/lines/batch_id=<n>`` (the JSON lines as text), the full totals
       of every window that closed since the previous watermark, plus
       corrections for closed windows that this batch's late rows changed.

    No row is dropped: a late row re-emits its window with the corrected
    total, and the last emission of a window is its full total.  Reads of the
    partials are pruned to the days involved.  Every output is keyed by batch
    id, so a replayed batch replaces its own attempt.  Call
    ``flush_open_windows`` when a finite replay ends.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        # One decode of the batch feeds both the watermark and the sums.
        rows = (decoded(batch, topic).select("arrival_ts", "user", "counter", "reject_reason")
                .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            close_windows(rows, output_root, batch_id, length_seconds)
        finally:
            rows.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit)
    return _trigger(writer, trigger).start()


_DAY_US = 86_400_000_000


def _day_index(ts):
    return F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("bigint")


def _earlier(spark: SparkSession, batch_id: int) -> Column:
    """Rows of this stream's earlier batches, and all of other streams."""
    return (F.col("stream") != stream_identity(spark)) | (F.col("batch_id") < batch_id)


def _previous_mark(spark: SparkSession, output_root: str, batch_id: int) -> int | None:
    try:
        marks = spark.read.parquet(f"{output_root}/marks")
    except AnalysisException:
        return None
    return marks.where(_earlier(spark, batch_id)).agg(F.max("watermark_us")).first()[0]


def close_windows(rows: DataFrame, output_root: str, batch_id: int,
                  length_seconds: int = 5) -> None:
    """One micro-batch of decoded messages (arrival_ts, user, counter,
    reject_reason): record its partial sums, advance the watermark, and emit
    the windows that closed plus corrections for late rows."""
    spark = rows.sparkSession
    length_us = int(length_seconds * 1_000_000)
    newest = rows.agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
    events = rows.where(F.col("reject_reason").isNull()).select("arrival_ts", "user", "counter")
    partial = (_partials(events, length_seconds)
               .withColumn("day_index", _day_index(F.col("window_start")))
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        # Clustered by day so each day folder gets few files per batch.
        write_batch(partial.hint("rebalance", "day_index"),
                         f"{output_root}/partials", batch_id, "day_index")
        previous = _previous_mark(spark, output_root, batch_id)
        mark = max([x for x in (previous, newest) if x is not None], default=None)
        write_batch(spark.createDataFrame([(mark,)], "watermark_us BIGINT"), f"{output_root}/marks", batch_id)
        if mark is None:
            return
        lo = previous if previous is not None else -(2 ** 62)
        end_us = F.unix_micros("window_start") + F.lit(length_us)
        late = (partial.where(end_us <= F.lit(lo))
                .select("window_start", "user", "day_index").distinct())
        late_days = [r.day_index for r in late.select("day_index").distinct().collect()]
        _emit_windows(spark, output_root, batch_id, length_us, lo, mark,
                      late.drop("day_index"), late_days)
    finally:
        partial.unpersist()


def _emit_windows(spark: SparkSession, output_root: str, batch_id: int, length_us: int,
                  lo: int, hi: int, late: DataFrame | None = None,
                  late_days: list[int] | None = None) -> None:
    """Emit full totals of windows ending in (lo, hi], plus the ``late`` windows."""
    schema = ("window_start TIMESTAMP, user STRING, total BIGINT, messages BIGINT, "
              f"day_index BIGINT, {BATCH_SCHEMA}")
    partials = (spark.read.schema(schema).parquet(f"{output_root}/partials")
                .where(_earlier(spark, batch_id + 1)))
    end_us = F.unix_micros("window_start") + F.lit(length_us)
    first_day = max(lo, -(2 ** 62)) // _DAY_US - 1
    last_day = hi // _DAY_US + 1
    closing = (partials.where((F.col("day_index") >= first_day)
                              & (F.col("day_index") <= last_day))
               .where((end_us > F.lit(lo)) & (end_us <= F.lit(hi))))
    if late is not None and late_days:
        corrected = (partials.where(F.col("day_index").isin(late_days))
                     .join(late, ["window_start", "user"], "left_semi"))
        closing = closing.unionByName(corrected).distinct()
    totals = (closing.groupBy("window_start", "user")
              .agg(F.sum("total").alias("total"), F.sum("messages").alias("messages"))
              .withColumn("line", json_line(F.col("user"), F.col("total")))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        write_batch(totals, f"{output_root}/emitted", batch_id)
        # The JSON lines themselves, one text file set per emitting batch.
        write_batch(totals.select(F.col("line").alias("value")), f"{output_root}/lines", batch_id, text=True)
    finally:
        totals.unpersist()


def flush_open_windows(spark: SparkSession, output_root: str, length_seconds: int = 5) -> None:
    """Emit the windows still open when a finite replay has ended."""
    last, mark = (spark.read.parquet(f"{output_root}/marks")
                  .agg(F.max("batch_id"), F.max("watermark_us")).first())
    if last is None or mark is None:
        return
    _emit_windows(spark, output_root, int(last) + 1, int(length_seconds * 1_000_000),
                  int(mark), 2 ** 62)


def read_emitted_totals(spark: SparkSession, output_root: str) -> DataFrame:
    """The last emission of every window and user, of all its messages: its full total and line."""
    emitted = spark.read.parquet(f"{output_root}/emitted")
    return (emitted.groupBy("window_start", "user")
            .agg(F.max_by(F.struct("total", "line"), "messages").alias("last"))
            .select("window_start", "user", "last.total", "last.line"))
