"""The live aggregate: one window per trigger, and what a redeploy has skipped.

``start_live_totals`` counts the messages of each trigger, whatever time they
carry, and logs the offsets it read.  A stream without a checkpoint starts at
the newest messages, so those appended while no stream ran are never counted;
``backfill_skipped`` finds them in the log's gaps and delivers them once.

The log is also the commit record: windows count only once their trigger is in
it, and it is written last.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.text import json_line, window_start
from tallyflow.operators.events import accepted_events, decoded
from tallyflow.operators.live import offset_gaps, skipped_totals
from tallyflow.sources.topic import DEFAULT_TOPIC, read_topic_stream
from tallyflow.streaming.commits import BATCH, BATCH_SCHEMA, write_batch

_LOG = ("trigger_ts TIMESTAMP, topic STRING, partition INT, from_offset BIGINT, until_offset BIGINT, "
        + BATCH_SCHEMA)
_WINDOWS = f"window_start TIMESTAMP, user STRING, total BIGINT, line STRING, {BATCH_SCHEMA}"


def start_live_totals(records: DataFrame, root: str, checkpoint: str, topic: str = DEFAULT_TOPIC,
                      trigger_seconds: int = 5, trigger: dict | None = None) -> StreamingQuery:
    """Sum each user's counters per trigger and write them below ``root`` when the trigger ends.

    ``root/windows`` has the totals with their JSON lines, ``root/trigger_log``
    the offsets of each trigger and partition.  ``trigger`` replaces the
    processing-time trigger, as tests do.
    """
    # The batch's own time, which the checkpoint records: a replayed batch keeps it.
    began = window_start(F.current_timestamp(), trigger_seconds).alias("trigger_ts")
    rows = decoded(records, topic).select(began, "topic", "partition", "offset", "user", "counter", "reject_reason")

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            totals = (batch.where("reject_reason IS NULL").groupBy("trigger_ts", "user")
                      .agg(F.sum(F.col("counter").cast("bigint")).alias("total")))
            write_batch(totals.select(F.col("trigger_ts").alias("window_start"), "user", "total",
                                      json_line(F.col("user"), F.col("total")).alias("line")),
                        f"{root}/windows", batch_id)
            write_batch(batch.groupBy("trigger_ts", "topic", "partition").agg(
                F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")),
                f"{root}/trigger_log", batch_id)
        finally:
            batch.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit)
    return writer.trigger(**(trigger or {"processingTime": f"{trigger_seconds} seconds"})).start()


def run_live_job(spark: SparkSession, root: str, checkpoint: str,
                 env: Mapping[str, str] | None = None) -> StreamingQuery:
    """Start the live aggregate on the topic that the environment settings name."""
    return start_live_totals(read_topic_stream(spark, env), root, checkpoint)


def read_trigger_log(spark: SparkSession, root: str) -> DataFrame:
    """What each trigger read, backfills included."""
    return spark.read.schema(_LOG).parquet(f"{root}/trigger_log")


def read_live_totals(spark: SparkSession, root: str) -> DataFrame:
    """Delivered totals with their lines; those of a trigger that isn't logged don't count yet."""
    logged = read_trigger_log(spark, root).select(*BATCH).distinct()
    return (spark.read.schema(_WINDOWS).parquet(f"{root}/windows").join(logged, [*BATCH], "left_semi")
            .select("window_start", "user", "total", "line"))


def backfill_skipped(records: DataFrame, root: str, topic: str = DEFAULT_TOPIC, length_seconds: int = 5) -> None:
    """Deliver what no trigger read to the live job's own output, in windows of the messages' time.

    ``records`` is the retained topic.  Once the totals are written, the gaps are
    logged like triggers, so a repeated backfill finds none, and one that failed
    midway has delivered nothing.  Run one backfill at a time.
    """
    spark, run = records.sparkSession, f"backfill-{uuid.uuid4().hex}"
    gaps = offset_gaps(read_trigger_log(spark, root).where(F.col("topic") == topic))
    # Written first: a running stream extends the log meanwhile.
    write_batch(gaps.withColumn("trigger_ts", F.current_timestamp()), f"{root}/gaps", 0, stream=run)
    gaps = spark.read.schema(_LOG).parquet(f"{root}/gaps").where(F.col("stream") == run).drop(*BATCH)
    if gaps.isEmpty():
        return
    totals = skipped_totals(accepted_events(records, topic), gaps, length_seconds)
    write_batch(totals, f"{root}/windows", 0, stream=run)
    write_batch(gaps, f"{root}/trigger_log", 0, stream=run)
