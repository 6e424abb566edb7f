"""The line router as a stream: both folders and per-run counters, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.routing import routed
from tallyflow.sources.folders import write_folders
from tallyflow.streaming.commits import BATCH, BATCH_SCHEMA, stream_identity, write_batch

_ROUTED = f"run_id STRING, seq INT, route STRING, bucket STRING, line STRING, {BATCH_SCHEMA}"


def start_route_stream(lines: DataFrame, output_root: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Record each micro-batch's routed rows in ``<root>/_routed``; from there, write its lines
    below ``<root>/data/<hour>/`` and ``<root>/errors/<hour>/`` and its counts per run
    into ``<root>/_counters``.

    A replayed batch replaces its own rows and counts, and writes only those files
    that its first attempt has not, so no line is lost or written twice.
    """
    def route(batch: DataFrame, batch_id: int) -> None:
        spark, stream = batch.sparkSession, stream_identity(batch.sparkSession)
        write_batch(routed(batch), f"{output_root}/_routed", batch_id)
        rows = (spark.read.schema(_ROUTED).parquet(f"{output_root}/_routed")
                .where((F.col("stream") == stream) & (F.col("batch_id") == batch_id)).drop(*BATCH))
        # A micro-batch is small: bringing its folders' lines together costs little
        # and gives each folder one file per batch, written in parallel.
        write_folders(rows.hint("rebalance", "route", "bucket"), output_root, f"{stream}-{batch_id}")
        write_batch(rows.groupBy("run_id").agg(
            F.count_if(F.col("route") == "data").alias("success_counter"),
            F.count_if(F.col("route") == "errors").alias("error_counter")), f"{output_root}/_counters", batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_routed_rows(spark: SparkSession, output_root: str) -> DataFrame:
    """The routed rows recorded beside the written lines (run_id, seq, route, bucket, line)."""
    return (spark.read.schema(_ROUTED).parquet(f"{output_root}/_routed")
            .select("run_id", "seq", "route", "bucket", "line"))


def read_running_counters(spark: SparkSession, output_root: str) -> DataFrame:
    """Counters per run so far: the batch increments summed."""
    return (spark.read.parquet(f"{output_root}/_counters").groupBy("run_id")
            .agg(F.sum("success_counter").alias("success_counter"),
                 F.sum("error_counter").alias("error_counter")))
